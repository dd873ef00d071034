-- uses: fact
SELECT DISTINCT * FROM fact

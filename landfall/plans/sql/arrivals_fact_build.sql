-- uses: fact
SELECT * FROM fact

-- uses: airports
SELECT * FROM airports

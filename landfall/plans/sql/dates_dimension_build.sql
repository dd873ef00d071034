-- uses: dates
SELECT * FROM dates

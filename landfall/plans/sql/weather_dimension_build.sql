-- uses: weather
SELECT * FROM weather

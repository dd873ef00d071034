-- uses: history
SELECT * FROM history

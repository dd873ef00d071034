-- uses: states
SELECT * FROM states

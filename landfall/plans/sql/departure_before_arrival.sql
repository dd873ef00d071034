-- uses: fact
SELECT DISTINCT cicid, arrdate, depdate, CAST(depdate - arrdate AS INTEGER) AS days
FROM fact WHERE depdate < arrdate

-- uses: fact
SELECT i94addr AS code, count(*) AS arrivals FROM fact
WHERE i94addr IS NOT NULL AND i94addr NOT IN (SELECT Code FROM state_codes)
GROUP BY i94addr

-- uses: fact, airports
SELECT i94port, count(*) AS arrivals FROM fact
WHERE i94port NOT IN (SELECT iata_code FROM airports)
GROUP BY i94port

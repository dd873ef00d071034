-- uses: fact, airports
SELECT c.i94port, c.arrivals, a.airports
FROM (SELECT i94port, count(*) AS arrivals FROM fact GROUP BY i94port) c
JOIN (SELECT iata_code, count(*) AS airports FROM airports GROUP BY iata_code) a ON a.iata_code = c.i94port

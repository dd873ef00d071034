-- uses: fact, states
SELECT s.state_code, s.state, coalesce(c.arrivals, 0) AS arrivals, s.total_population,
       CASE WHEN s.total_population > 0 THEN coalesce(c.arrivals, 0) * 100000 / s.total_population END AS arrivals_per_100k
FROM states s
LEFT JOIN (SELECT i94addr, count(*) AS arrivals FROM fact GROUP BY i94addr) c ON c.i94addr = s.state_code

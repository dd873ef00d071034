-- uses: fact, states
SELECT c.state_code, s.state, c.arrivals, s.total_population, s.american_indian_and_alaska_native,
       s.asian, s.black_or_african_american, s.hispanic_or_latino, s.white
FROM (SELECT i94addr AS state_code, count(*) AS arrivals FROM fact GROUP BY i94addr) c
LEFT JOIN states s ON s.state_code = c.state_code

-- uses: fact, weather, states
SELECT f.*, w.country AS residence_country, w.temperature AS residence_temperature,
       s.state AS destination_state, s.total_population AS destination_population,
       CAST(dayofweek(f.arrdate) + 1 AS INTEGER) AS arrival_dayofweek
FROM fact f
LEFT JOIN weather w ON w.country_code = f.i94res
LEFT JOIN states s ON s.state_code = f.i94addr

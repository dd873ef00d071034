-- uses: weather
SELECT w.country_code, CASE WHEN n.matched THEN w.country ELSE c.I94CTRY END AS country, w.temperature
FROM weather w JOIN country_codes c ON c.Code = w.country_code,
LATERAL (SELECT w.latitude IS NOT NULL AS matched) n

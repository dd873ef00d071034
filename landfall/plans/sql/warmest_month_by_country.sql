WITH m AS (
  SELECT CASE upper(Country) WHEN 'ZANTRIA (REPUBLIC OF THE)' THEN 'ZANTRIA'
              WHEN 'CÔTE D''ELVARRE' THEN 'ELVARRE COAST' ELSE upper(Country) END AS country,
         CAST(substr(dt, 6, 2) AS INTEGER) AS month, avg(AverageTemperature) AS mean_temperature
  FROM city_temperatures GROUP BY 1, 2
)
SELECT country, month, mean_temperature FROM (
  SELECT *, rank() OVER (PARTITION BY country ORDER BY mean_temperature DESC) AS rk
  FROM m WHERE mean_temperature IS NOT NULL
) WHERE rk = 1

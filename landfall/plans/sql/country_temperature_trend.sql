WITH y AS (
  SELECT CASE upper(Country) WHEN 'ZANTRIA (REPUBLIC OF THE)' THEN 'ZANTRIA'
              WHEN 'CÔTE D''ELVARRE' THEN 'ELVARRE COAST' ELSE upper(Country) END AS country,
         CAST(substr(dt, 1, 4) AS INTEGER) AS year,
         count(AverageTemperature) AS readings, avg(AverageTemperature) AS mean_temperature
  FROM city_temperatures GROUP BY 1, 2
)
SELECT y.country, y.year, y.readings, y.mean_temperature, y.mean_temperature - p.mean_temperature AS change
FROM y LEFT JOIN y p ON p.country = y.country AND p.year = y.year - 1

WITH y AS (
  SELECT CASE upper(Country) WHEN 'ZANTRIA (REPUBLIC OF THE)' THEN 'ZANTRIA'
              WHEN 'CÔTE D''ELVARRE' THEN 'ELVARRE COAST' ELSE upper(Country) END AS country,
         CAST(substr(dt, 1, 4) AS INTEGER) AS year, avg(AverageTemperature) AS mean_temperature
  FROM city_temperatures WHERE CAST(substr(dt, 1, 4) AS INTEGER) BETWEEN 1950 AND 2012
  GROUP BY 1, 2
)
SELECT country, count(*) AS years,
       CASE WHEN count(*) >= 2 THEN 10 * regr_slope(mean_temperature, year) END AS slope_per_decade
FROM y WHERE mean_temperature IS NOT NULL GROUP BY country

WITH named AS (
  SELECT CASE upper(Country)
           WHEN 'ZANTRIA (REPUBLIC OF THE)' THEN 'ZANTRIA'
           WHEN 'CÔTE D''ELVARRE' THEN 'ELVARRE COAST'
           ELSE upper(Country) END AS country,
         AverageTemperature, Latitude, Longitude
  FROM city_temperatures WHERE starts_with(dt, '2013')
)
SELECT country, avg(AverageTemperature) AS temperature,
       min({'a': Latitude, 'b': Longitude}).a AS latitude,
       min({'a': Latitude, 'b': Longitude}).b AS longitude
FROM named GROUP BY country

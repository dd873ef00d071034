WITH named AS (
  SELECT CASE upper(Country)
           WHEN 'ZANTRIA (REPUBLIC OF THE)' THEN 'ZANTRIA'
           WHEN 'CÔTE D''ELVARRE' THEN 'ELVARRE COAST'
           ELSE upper(Country) END AS country,
         AverageTemperature, Latitude, Longitude
  FROM city_temperatures
  WHERE starts_with(dt, '2013')
), per_name AS (
  SELECT country, avg(AverageTemperature) AS temperature,
         min({'a': Latitude, 'b': Longitude}) AS pair
  FROM named GROUP BY country
), lookup AS (
  SELECT CAST(Code AS BIGINT) AS country_code,
         CASE I94CTRY
           WHEN 'INVALID: VESTORIA' THEN 'VESTORIA'
           WHEN 'INVALID: OSTMARK' THEN 'OSTMARK'
           WHEN 'MARQUAND, PRC' THEN 'MARQUAND'
           WHEN 'TALO-BRISSE' THEN 'TALO BRISSE'
           ELSE I94CTRY END AS country
  FROM country_codes
)
SELECT l.country_code, l.country, p.temperature, p.pair.a AS latitude, p.pair.b AS longitude
FROM lookup l LEFT JOIN per_name p ON l.country = p.country

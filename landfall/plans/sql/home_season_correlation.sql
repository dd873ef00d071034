-- uses: fact
WITH normals AS (
  SELECT CASE upper(Country) WHEN 'ZANTRIA (REPUBLIC OF THE)' THEN 'ZANTRIA' WHEN 'CÔTE D''ELVARRE' THEN 'ELVARRE COAST'
              ELSE upper(Country) END AS country,
         CAST(substr(dt, 6, 2) AS INTEGER) AS month, avg(AverageTemperature) AS normal
  FROM city_temperatures GROUP BY ALL HAVING normal IS NOT NULL
),
names AS (
  SELECT CAST(Code AS INTEGER) AS country_code,
         CASE I94CTRY WHEN 'INVALID: VESTORIA' THEN 'VESTORIA' WHEN 'INVALID: OSTMARK' THEN 'OSTMARK'
              WHEN 'MARQUAND, PRC' THEN 'MARQUAND' WHEN 'TALO-BRISSE' THEN 'TALO BRISSE' ELSE I94CTRY END AS country
  FROM country_codes
),
months AS (
  SELECT country_code, n.country, month, normal,
         (SELECT count(*) FROM fact WHERE i94res = country_code) AS arrivals,
         (SELECT count(*) FROM fact WHERE i94res = country_code AND month(arrdate) = o.month) AS n
  FROM names n JOIN normals o ON o.country = n.country
)
SELECT country_code, country, max(arrivals)::BIGINT AS arrivals,
       CASE WHEN min(n) < max(n) AND min(normal) < max(normal) THEN corr(normal, n) END AS correlation
FROM months GROUP BY country_code, country HAVING max(arrivals) > 0 AND count(*) = 12

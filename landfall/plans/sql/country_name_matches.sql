WITH s AS (
  SELECT DISTINCT Country AS country,
         CASE upper(Country) WHEN 'ZANTRIA (REPUBLIC OF THE)' THEN 'ZANTRIA'
              WHEN 'CÔTE D''ELVARRE' THEN 'ELVARRE COAST' ELSE upper(Country) END AS aligned
  FROM city_temperatures
), l AS (
  SELECT CASE I94CTRY WHEN 'INVALID: VESTORIA' THEN 'VESTORIA' WHEN 'INVALID: OSTMARK' THEN 'OSTMARK'
              WHEN 'MARQUAND, PRC' THEN 'MARQUAND' WHEN 'TALO-BRISSE' THEN 'TALO BRISSE' ELSE I94CTRY END AS aligned,
         count(*) AS matched_codes
  FROM country_codes GROUP BY 1
)
SELECT s.country, s.aligned, coalesce(l.matched_codes, 0) AS matched_codes
FROM s LEFT JOIN l ON l.aligned = s.aligned

WITH names AS (
  SELECT DISTINCT upper(Country) AS country FROM city_temperatures WHERE upper(Country) NOT IN (SELECT I94CTRY FROM country_codes)
),
pairs AS (
  SELECT country, Code AS country_code, I94CTRY AS lookup_name,
         list_distinct(regexp_extract_all(country, '[\p{L}\p{M}\p{N}]+')) AS a,
         list_distinct(regexp_extract_all(upper(I94CTRY), '[\p{L}\p{M}\p{N}]+')) AS b
  FROM names CROSS JOIN country_codes
)
SELECT country, country_code, lookup_name, len(list_intersect(a, b)) / least(len(a), len(b)) AS score
FROM pairs WHERE len(list_intersect(a, b)) >= 0.5 * least(len(a), len(b)) AND len(list_intersect(a, b)) > 0

-- uses: fact
SELECT field, code, count(*) AS arrivals FROM (
  SELECT 'i94cit' AS field, i94cit AS code FROM fact
  UNION ALL SELECT 'i94res', i94res FROM fact
) WHERE code IS NOT NULL AND code NOT IN (SELECT Code FROM country_codes)
GROUP BY field, code

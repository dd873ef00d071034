-- uses: fact, weather
SELECT a.country_code, w.country, a.travellers, a.median_age
FROM (SELECT i94res AS country_code, count(*) AS travellers, CAST(median(i94bir) AS DOUBLE) AS median_age
      FROM fact WHERE i94bir IS NOT NULL GROUP BY i94res) a
LEFT JOIN weather w ON w.country_code = a.country_code

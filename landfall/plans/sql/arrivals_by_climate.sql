-- uses: fact, weather
SELECT CASE WHEN w.temperature IS NULL THEN 'unknown' WHEN w.temperature < 10 THEN 'cold'
            WHEN w.temperature < 20 THEN 'mild' ELSE 'hot' END AS band,
       count(DISTINCT f.i94res) AS countries, count(*) AS arrivals
FROM fact f LEFT JOIN weather w ON w.country_code = f.i94res
GROUP BY 1

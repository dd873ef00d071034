-- uses: fact, weather
WITH c AS (
  SELECT w.country_code, w.temperature, count(*) AS arrivals
  FROM fact f JOIN weather w ON w.country_code = f.i94res
  WHERE w.temperature IS NOT NULL GROUP BY ALL
)
SELECT count(*) AS countries,
       CASE WHEN count(*) >= 2 AND var_pop(temperature) > 0 AND var_pop(arrivals) > 0
            THEN corr(temperature, arrivals) END AS correlation,
       sum(temperature * arrivals) / sum(arrivals) AS weighted_mean_temperature
FROM c

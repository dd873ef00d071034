WITH d AS (
  SELECT DISTINCT ON (dt, City, Country, Latitude, Longitude) dt, City, Country, Latitude, Longitude,
         AverageTemperature AS t,
         CAST(substr(dt, 1, 4) AS INTEGER) * 12 + CAST(substr(dt, 6, 2) AS INTEGER) AS m
  FROM city_temperatures
), n AS (
  SELECT *,
    last(t IGNORE NULLS) OVER (PARTITION BY City, Country, Latitude, Longitude ORDER BY m ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS t0,
    last(CASE WHEN t IS NOT NULL THEN m END IGNORE NULLS) OVER (PARTITION BY City, Country, Latitude, Longitude ORDER BY m ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m0,
    first(t IGNORE NULLS) OVER (PARTITION BY City, Country, Latitude, Longitude ORDER BY m ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS t1,
    first(CASE WHEN t IS NOT NULL THEN m END IGNORE NULLS) OVER (PARTITION BY City, Country, Latitude, Longitude ORDER BY m ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS m1
  FROM d
)
SELECT dt, City, Country, Latitude, Longitude,
       coalesce(t, t0 + (t1 - t0) * (m - m0) / (m1 - m0)) AS temperature,
       t IS NULL AND t0 IS NOT NULL AND t1 IS NOT NULL AS filled
FROM n

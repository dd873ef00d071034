-- uses: fact
WITH l0 AS (
  SELECT i94yr, i94mon, i94res, i94addr, gender, i94bir AS age, count(*) AS n
  FROM (SELECT DISTINCT * FROM fact) GROUP BY ALL
), l1 AS (
  SELECT i94yr, i94mon, i94res, i94addr, gender, CAST(floor(age / 10.0) * 10 AS INTEGER) AS age, sum(n) AS n
  FROM l0 WHERE n < 10 GROUP BY ALL
), l2 AS (
  SELECT i94yr, i94mon, i94res, gender, age, sum(n) AS n FROM l1 WHERE n < 10 GROUP BY ALL
), l3 AS (
  SELECT i94yr, i94mon, i94res, sum(n) AS n FROM l2 WHERE n < 10 GROUP BY ALL
)
SELECT 0 AS level, i94yr, i94mon, i94res, i94addr, gender, age, CAST(n AS BIGINT) AS travellers FROM l0 WHERE n >= 10
UNION ALL SELECT 1, i94yr, i94mon, i94res, i94addr, gender, age, CAST(n AS BIGINT) FROM l1 WHERE n >= 10
UNION ALL SELECT 2, i94yr, i94mon, i94res, NULL, gender, age, CAST(n AS BIGINT) FROM l2 WHERE n >= 10
UNION ALL SELECT 3, i94yr, i94mon, i94res, NULL, NULL, NULL, CAST(n AS BIGINT) FROM l3 WHERE n >= 10

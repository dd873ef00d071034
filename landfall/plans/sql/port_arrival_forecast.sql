-- uses: fact
WITH c AS (
  SELECT i94port, CAST(i94yr AS BIGINT) * 12 + i94mon - 1 AS t, count(*) AS n
  FROM fact GROUP BY i94port, CAST(i94yr AS BIGINT) * 12 + i94mon - 1
), g AS (
  SELECT max(t) AS last_t FROM c
), p AS (
  SELECT i94port, min(t) AS first_t FROM c GROUP BY i94port
), s AS (
  SELECT i94port, unnest(generate_series(first_t, last_t)) AS t FROM p, g
), z AS (
  SELECT s.i94port, s.t, coalesce(c.n, 0) AS n FROM s LEFT JOIN c ON c.i94port = s.i94port AND c.t = s.t
), r AS (
  SELECT z.* FROM z, g WHERE z.t > g.last_t - 12
)
SELECT i94port,
       CAST(floor((max(t) + 1) / 12) AS INTEGER) AS forecast_year,
       CAST((max(t) + 1) % 12 + 1 AS INTEGER) AS forecast_month,
       avg(n) AS forecast_arrivals,
       count(*) AS months_used,
       arg_max(n, t) AS last_arrivals
FROM r GROUP BY i94port

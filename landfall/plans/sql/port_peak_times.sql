-- uses: fact, dates
WITH c AS (
  SELECT f.i94port, d.dayofweek AS period, count(*) AS arrivals
  FROM fact f JOIN dates d ON f.arrdate = d.date GROUP BY ALL
), r AS (
  SELECT *, sum(arrivals) OVER (PARTITION BY i94port) AS port_arrivals,
         rank() OVER (PARTITION BY i94port ORDER BY arrivals DESC) AS rk
  FROM c
)
SELECT i94port, period, arrivals, CAST(port_arrivals AS BIGINT) AS port_arrivals FROM r WHERE rk = 1

-- uses: fact
WITH c AS (
  SELECT i94port, airline, count(*) AS airline_arrivals FROM fact GROUP BY ALL
), t AS (
  SELECT *, sum(airline_arrivals) OVER (PARTITION BY i94port) AS port_arrivals FROM c
), r AS (
  SELECT *, rank() OVER (PARTITION BY i94port ORDER BY airline_arrivals DESC) AS rk
  FROM t WHERE airline IS NOT NULL
)
SELECT i94port, airline, airline_arrivals, CAST(port_arrivals AS BIGINT) AS port_arrivals,
       airline_arrivals / port_arrivals AS share
FROM r WHERE rk = 1

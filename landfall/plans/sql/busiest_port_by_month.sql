-- uses: fact
SELECT i94yr, i94mon, i94port, arrivals, port_rank FROM (
  SELECT i94yr, i94mon, i94port, count(*) AS arrivals,
         CAST(rank() OVER (PARTITION BY i94yr, i94mon ORDER BY count(*) DESC) AS INTEGER) AS port_rank
  FROM fact GROUP BY i94yr, i94mon, i94port
) WHERE port_rank <= 1

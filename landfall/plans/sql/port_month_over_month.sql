-- uses: fact
WITH c AS (SELECT i94port, i94yr, i94mon, count(*) AS arrivals FROM fact GROUP BY ALL)
SELECT c.i94port, c.i94yr, c.i94mon, c.arrivals, p.arrivals AS prev_arrivals,
       c.arrivals - p.arrivals AS change
FROM c LEFT JOIN c p
  ON p.i94port = c.i94port AND p.i94yr * 12 + p.i94mon = c.i94yr * 12 + c.i94mon - 1

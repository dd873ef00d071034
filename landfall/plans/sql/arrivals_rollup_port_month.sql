-- uses: fact
SELECT i94yr, i94mon, i94port,
       CAST(grouping(i94yr) + grouping(i94mon) + grouping(i94port) AS INTEGER) AS level,
       count(*) AS arrivals
FROM fact GROUP BY ROLLUP (i94yr, i94mon, i94port)

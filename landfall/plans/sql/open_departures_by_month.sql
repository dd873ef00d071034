-- uses: fact
SELECT i94yr, i94mon, count(*) AS arrivals, count(*) FILTER (WHERE depdate IS NULL) AS open,
       count(*) FILTER (WHERE depdate IS NULL) / count(*) AS open_share
FROM fact GROUP BY i94yr, i94mon

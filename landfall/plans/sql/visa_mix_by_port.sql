-- uses: fact
SELECT i94port, visatype, arrivals, CAST(port_arrivals AS BIGINT) AS port_arrivals,
       arrivals / port_arrivals AS share
FROM (SELECT i94port, visatype, count(*) AS arrivals,
             sum(count(*)) OVER (PARTITION BY i94port) AS port_arrivals
      FROM fact GROUP BY i94port, visatype)

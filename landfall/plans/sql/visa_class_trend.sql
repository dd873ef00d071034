-- uses: all_facts
WITH months AS (SELECT DISTINCT i94yr, i94mon FROM all_facts),
counts AS (
  SELECT c.visatype, m.i94yr, m.i94mon, count(f.cicid) AS arrivals
  FROM (SELECT DISTINCT visatype FROM all_facts) c CROSS JOIN months m
  LEFT JOIN all_facts f ON f.visatype = c.visatype AND f.i94yr = m.i94yr AND f.i94mon = m.i94mon
  GROUP BY ALL
)
SELECT n.visatype, n.i94yr, n.i94mon, n.arrivals, b.arrivals AS prev_year_arrivals, n.arrivals - b.arrivals AS change
FROM counts n LEFT JOIN counts b ON b.visatype = n.visatype AND b.i94yr = n.i94yr - 1 AND b.i94mon = n.i94mon

-- uses: fact
SELECT i94yr, i94mon,
       CASE i94mode WHEN 1 THEN 'air' WHEN 2 THEN 'sea' WHEN 3 THEN 'land' WHEN 9 THEN 'not reported' ELSE 'unknown' END AS mode,
       count(*) AS arrivals
FROM fact GROUP BY ALL

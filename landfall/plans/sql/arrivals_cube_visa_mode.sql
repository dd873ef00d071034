-- uses: fact
SELECT i94visa, i94mode, grouping(i94visa) = 1 AS all_visa, grouping(i94mode) = 1 AS all_mode,
       count(*) AS arrivals
FROM fact GROUP BY CUBE (i94visa, i94mode)

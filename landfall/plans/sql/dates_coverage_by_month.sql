-- uses: fact, dates
WITH span AS (SELECT min(date) AS first, max(date) AS last FROM dates),
days AS (
  SELECT CAST(d AS DATE) AS day FROM span, generate_series(CAST(date_trunc('month', first) AS TIMESTAMP),
         CAST(last_day(last) AS TIMESTAMP), INTERVAL 1 DAY) AS g(d)
),
arr AS (SELECT DISTINCT arrdate AS day FROM fact WHERE arrdate IS NOT NULL),
dep AS (SELECT DISTINCT depdate AS day FROM fact WHERE depdate IS NOT NULL)
SELECT CAST(year(d.day) AS INTEGER) AS year, CAST(month(d.day) AS INTEGER) AS month,
       count(*) AS days, count(a.day) AS arrival_days, count(p.day) AS departure_days,
       count(*) FILTER (WHERE a.day IS NULL AND p.day IS NULL) AS idle_days
FROM days d LEFT JOIN arr a ON a.day = d.day LEFT JOIN dep p ON p.day = d.day
GROUP BY 1, 2

-- uses: fact
SELECT i94port, arrival_date, arrivals,
       CAST(sum(arrivals) OVER (PARTITION BY i94port, date_trunc('month', arrival_date) ORDER BY arrival_date
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS month_to_date
FROM (SELECT i94port, arrdate AS arrival_date, count(*) AS arrivals FROM fact GROUP BY ALL)

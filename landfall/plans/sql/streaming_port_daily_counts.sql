-- uses: fact
SELECT i94port, arrdate AS arrival_date, count(*) AS arrivals FROM fact GROUP BY i94port, arrdate

-- uses: fact, weather
SELECT c.arrival_year, c.arrival_month, c.country_code, w.country, c.arrivals
FROM (SELECT CAST(year(arrdate) AS INTEGER) AS arrival_year, CAST(month(arrdate) AS INTEGER) AS arrival_month,
             i94res AS country_code, count(*) AS arrivals
      FROM fact GROUP BY ALL) c
LEFT JOIN weather w ON w.country_code = c.country_code

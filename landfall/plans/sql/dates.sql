-- uses: fact
SELECT d AS date,
       CAST(year(d) AS INTEGER) AS year,
       CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day,
       CAST(dayofweek(d) + 1 AS INTEGER) AS dayofweek,
       CAST(dayofyear(d) AS INTEGER) AS dayofyear
FROM (SELECT arrdate AS d FROM fact UNION SELECT depdate FROM fact)
WHERE d IS NOT NULL

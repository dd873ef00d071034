-- uses: fact
SELECT DISTINCT cicid, i94yr, i94mon, arrdate,
       CAST(make_date(i94yr, i94mon, 1) - arrdate AS INTEGER) AS days_early
FROM fact WHERE arrdate < make_date(i94yr, i94mon, 1)

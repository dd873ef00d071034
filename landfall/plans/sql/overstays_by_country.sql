WITH r AS (
  SELECT CASE WHEN i94res > -2147483649 AND i94res < 2147483648 THEN CAST(trunc(i94res) AS INTEGER) END AS country_code,
         CASE WHEN regexp_full_match(dtaddto, '[0-9]{8}') THEN try_strptime(dtaddto, '%m%d%Y')::DATE END AS admitted_until,
         CASE WHEN depdate > -2147483649 AND depdate < 2147483648 AND trunc(depdate) BETWEEN -715509 AND 2936549
              THEN DATE '1960-01-01' + CAST(trunc(depdate) AS INTEGER) END AS departure
  FROM arrival_records
)
SELECT country_code, count(*) AS checked, count(*) FILTER (WHERE departure > admitted_until) AS overstays,
       count(*) FILTER (WHERE departure > admitted_until) / count(*) AS overstay_share
FROM r WHERE admitted_until IS NOT NULL AND departure IS NOT NULL
GROUP BY country_code

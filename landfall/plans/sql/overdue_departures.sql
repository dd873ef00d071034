WITH landed AS (
  SELECT *, 1 AS is_newer FROM arrival_records UNION ALL BY NAME SELECT *, 0 AS is_newer FROM earlier_arrival_records
),
latest AS (
  SELECT *, CASE WHEN regexp_full_match(dtaddto, '[0-9]{8}') THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END AS admitted_until
  FROM landed
  QUALIFY row_number() OVER (PARTITION BY cicid ORDER BY i94yr DESC, i94mon DESC, is_newer DESC) = 1
)
SELECT cicid, CAST(trunc(i94res) AS INTEGER) AS country_code, i94port, visatype,
       DATE '1960-01-01' + CAST(trunc(arrdate) AS INTEGER) AS arrival_date, admitted_until,
       CAST(DATE '2016-12-31' - admitted_until AS INTEGER) AS days_overdue
FROM latest WHERE depdate IS NULL AND admitted_until < DATE '2016-12-31'

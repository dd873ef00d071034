WITH cells AS (
  UNPIVOT (SELECT i94yr, i94mon, i94cit, i94res, i94visa, i94mode, i94bir, arrdate, depdate FROM arrival_records
           UNION ALL SELECT i94yr, i94mon, i94cit, i94res, i94visa, i94mode, i94bir, arrdate, depdate FROM earlier_arrival_records)
  ON COLUMNS(*) INTO NAME column_name VALUE v
),
judged AS (
  SELECT column_name, v, isnan(v) AS is_nan,
         NOT isnan(v) AND (v <= -2147483649 OR v >= 2147483648
           OR (column_name IN ('arrdate', 'depdate') AND trunc(v) NOT BETWEEN -715509 AND 2936549)) AS is_outside
  FROM cells
)
SELECT column_name, count(*) AS filled, count(*) FILTER (is_nan) AS not_a_number, count(*) FILTER (is_outside) AS out_of_range,
       count(*) FILTER (NOT is_nan AND NOT is_outside AND v <> trunc(v)) AS truncated
FROM judged GROUP BY column_name

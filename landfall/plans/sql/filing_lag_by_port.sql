WITH r AS (
  SELECT i94port,
         CASE WHEN regexp_full_match(dtadfile, '[0-9]{8}') THEN try_strptime(dtadfile, '%Y%m%d')::DATE END
         - CASE WHEN arrdate > -2147483649 AND arrdate < 2147483648 AND trunc(arrdate) BETWEEN -715509 AND 2936549
                THEN DATE '1960-01-01' + CAST(trunc(arrdate) AS INTEGER) END AS lag
  FROM arrival_records
)
SELECT i94port, count(*) AS records, CAST(median(lag) AS DOUBLE) AS median_lag_days,
       avg(lag) AS mean_lag_days, CAST(max(lag) AS INTEGER) AS max_lag_days
FROM r WHERE lag IS NOT NULL GROUP BY i94port

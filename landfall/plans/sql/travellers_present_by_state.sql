-- uses: history
WITH stays AS (
  SELECT i94addr AS state_code, arrdate, depdate FROM history WHERE depdate IS NULL OR depdate >= arrdate
),
days AS (
  SELECT state_code, day, sum(arrived)::BIGINT AS arrived, sum(departed)::BIGINT AS departed
  FROM (SELECT state_code, arrdate AS day, 1 AS arrived, 0 AS departed FROM stays
        UNION ALL SELECT state_code, depdate, 0, 1 FROM stays WHERE depdate IS NOT NULL)
  GROUP BY state_code, day
)
SELECT *, sum(arrived - departed) OVER (PARTITION BY state_code ORDER BY day)::BIGINT AS present FROM days

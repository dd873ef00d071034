-- uses: history
WITH stays AS (
  SELECT visatype, arrdate, depdate, max(greatest(arrdate, coalesce(depdate, arrdate))) OVER () AS last_day
  FROM history WHERE depdate IS NULL OR depdate >= arrdate
),
lengths AS (
  SELECT visatype, CAST(coalesce(depdate, last_day) - arrdate AS INTEGER) AS days, count(*) AS records, count(depdate) AS departures
  FROM stays GROUP BY ALL
),
at_risk AS (
  SELECT *, sum(records) OVER (PARTITION BY visatype ORDER BY days DESC)::BIGINT AS at_risk FROM lengths
)
SELECT visatype, days, at_risk, departures,
       product(1 - departures / at_risk) OVER (PARTITION BY visatype ORDER BY days) AS share_staying
FROM at_risk WHERE departures > 0

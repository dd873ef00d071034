-- uses: fact
SELECT visatype, count(*) AS stays,
       CAST(median(depdate - arrdate) AS DOUBLE) AS median_stay_days,
       avg(depdate - arrdate) AS mean_stay_days,
       CAST(max(depdate - arrdate) AS INTEGER) AS max_stay_days
FROM fact
WHERE arrdate IS NOT NULL AND depdate IS NOT NULL AND depdate >= arrdate
GROUP BY visatype

-- uses: fact
SELECT i94port,
       CASE WHEN i94bir IS NULL OR i94bir < 0 THEN 'unknown'
            WHEN i94bir <= 17 THEN '0-17' WHEN i94bir <= 34 THEN '18-34'
            WHEN i94bir <= 54 THEN '35-54' ELSE '55+' END AS age_band,
       count(*) AS arrivals
FROM fact GROUP BY ALL

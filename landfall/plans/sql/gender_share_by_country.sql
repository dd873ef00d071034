-- uses: fact
SELECT i94res AS country_code, count(*) AS arrivals,
       count(*) FILTER (WHERE gender = 'F') AS female,
       count(*) FILTER (WHERE gender = 'M') AS male,
       count(*) FILTER (WHERE gender NOT IN ('F', 'M')) AS other,
       count(*) FILTER (WHERE gender IS NULL) AS unknown,
       CASE WHEN count(*) FILTER (WHERE gender IN ('F', 'M')) > 0
            THEN count(*) FILTER (WHERE gender = 'F') / count(*) FILTER (WHERE gender IN ('F', 'M')) END AS female_share
FROM fact GROUP BY i94res

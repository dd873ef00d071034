-- uses: fact
SELECT p.citizenship_code, p.residence_code, a.I94CTRY AS citizenship_country,
       b.I94CTRY AS residence_country, p.arrivals
FROM (SELECT i94cit AS citizenship_code, i94res AS residence_code, count(*) AS arrivals
      FROM fact WHERE i94cit IS NOT NULL AND i94cit <> i94res GROUP BY ALL) p
LEFT JOIN country_codes a ON a.Code = p.citizenship_code
LEFT JOIN country_codes b ON b.Code = p.residence_code

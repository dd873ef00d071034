-- uses: fact
SELECT * FROM (
  SELECT i94port, i94res AS country_code, count(*) AS arrivals,
         CAST(rank() OVER (PARTITION BY i94port ORDER BY count(*) DESC) AS INTEGER) AS residence_rank
  FROM fact GROUP BY i94port, i94res
) WHERE residence_rank <= 5

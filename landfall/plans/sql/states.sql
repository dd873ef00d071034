WITH city AS (
  SELECT state_code, city_name,
         min(state_name) AS state_name,
         max(median_age) AS median_age,
         max(male_population) AS male_population,
         max(female_population) AS female_population,
         max(total_population) AS total_population,
         sum(race_count) FILTER (WHERE race = 'American Indian and Alaska Native') AS american_indian_and_alaska_native,
         sum(race_count) FILTER (WHERE race = 'Asian') AS asian,
         sum(race_count) FILTER (WHERE race = 'Black or African-American') AS black_or_african_american,
         sum(race_count) FILTER (WHERE race = 'Hispanic or Latino') AS hispanic_or_latino,
         sum(race_count) FILTER (WHERE race = 'White') AS white
  FROM city_demographics
  GROUP BY state_code, city_name
)
SELECT state_code,
       min(state_name) AS state,
       avg(median_age) AS median_age,
       CAST(sum(male_population) AS BIGINT) AS male_population,
       CAST(sum(female_population) AS BIGINT) AS female_population,
       CAST(sum(total_population) AS BIGINT) AS total_population,
       CAST(sum(american_indian_and_alaska_native) AS BIGINT) AS american_indian_and_alaska_native,
       CAST(sum(asian) AS BIGINT) AS asian,
       CAST(sum(black_or_african_american) AS BIGINT) AS black_or_african_american,
       CAST(sum(hispanic_or_latino) AS BIGINT) AS hispanic_or_latino,
       CAST(sum(white) AS BIGINT) AS white
FROM city
GROUP BY state_code

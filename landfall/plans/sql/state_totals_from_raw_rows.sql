SELECT state_code, min(state_name) AS state, avg(median_age) AS median_age,
       sum(male_population) AS male_population, sum(female_population) AS female_population,
       sum(total_population) AS total_population
FROM city_demographics GROUP BY state_code

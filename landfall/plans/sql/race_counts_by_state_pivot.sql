SELECT state_code,
       sum(race_count) FILTER (WHERE race = 'American Indian and Alaska Native') AS american_indian_and_alaska_native,
       sum(race_count) FILTER (WHERE race = 'Asian') AS asian,
       sum(race_count) FILTER (WHERE race = 'Black or African-American') AS black_or_african_american,
       sum(race_count) FILTER (WHERE race = 'Hispanic or Latino') AS hispanic_or_latino,
       sum(race_count) FILTER (WHERE race = 'White') AS white
FROM city_demographics GROUP BY state_code

-- uses: states
WITH cells AS (
  SELECT state_code, race, population FROM (
    SELECT state_code, 'American Indian and Alaska Native' AS race, american_indian_and_alaska_native AS population FROM states
    UNION ALL SELECT state_code, 'Asian', asian FROM states
    UNION ALL SELECT state_code, 'Black or African-American', black_or_african_american FROM states
    UNION ALL SELECT state_code, 'Hispanic or Latino', hispanic_or_latino FROM states
    UNION ALL SELECT state_code, 'White', white FROM states
  ) WHERE population IS NOT NULL
)
SELECT state_code, race, population,
       CASE WHEN sum(population) OVER (PARTITION BY state_code) <> 0
            THEN population / sum(population) OVER (PARTITION BY state_code) END AS share
FROM cells

-- uses: states
SELECT state_code, state, race, population FROM (
  SELECT state_code, state, 'American Indian and Alaska Native' AS race, american_indian_and_alaska_native AS population FROM states
  UNION ALL SELECT state_code, state, 'Asian', asian FROM states
  UNION ALL SELECT state_code, state, 'Black or African-American', black_or_african_american FROM states
  UNION ALL SELECT state_code, state, 'Hispanic or Latino', hispanic_or_latino FROM states
  UNION ALL SELECT state_code, state, 'White', white FROM states
) WHERE population IS NOT NULL

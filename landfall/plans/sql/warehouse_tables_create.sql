-- uses: fact, weather, states, airports, dates
WITH cols(table_name, column_name, data_type, is_partition, is_key) AS (
  VALUES
    ('arrivals', 'cicid', 'bigint', false, true),
    ('arrivals', 'i94cit', 'int', false, false),
    ('arrivals', 'i94res', 'int', false, false),
    ('arrivals', 'i94port', 'string', false, false),
    ('arrivals', 'i94visa', 'int', false, false),
    ('arrivals', 'i94mode', 'int', false, false),
    ('arrivals', 'i94bir', 'int', false, false),
    ('arrivals', 'arrdate', 'date', false, false),
    ('arrivals', 'depdate', 'date', false, false),
    ('arrivals', 'airline', 'string', false, false),
    ('arrivals', 'fltno', 'string', false, false),
    ('arrivals', 'visatype', 'string', false, false),
    ('arrivals', 'gender', 'string', false, false),
    ('arrivals', 'i94addr', 'string', false, false),
    ('arrivals', 'i94yr', 'int', true, false),
    ('arrivals', 'i94mon', 'int', true, false),
    ('weather', 'country_code', 'bigint', false, true),
    ('weather', 'country', 'string', false, false),
    ('weather', 'temperature', 'double', false, false),
    ('weather', 'latitude', 'string', false, false),
    ('weather', 'longitude', 'string', false, false),
    ('states', 'state_code', 'string', false, true),
    ('states', 'state', 'string', false, false),
    ('states', 'median_age', 'double', false, false),
    ('states', 'male_population', 'bigint', false, false),
    ('states', 'female_population', 'bigint', false, false),
    ('states', 'total_population', 'bigint', false, false),
    ('states', 'american_indian_and_alaska_native', 'bigint', false, false),
    ('states', 'asian', 'bigint', false, false),
    ('states', 'black_or_african_american', 'bigint', false, false),
    ('states', 'hispanic_or_latino', 'bigint', false, false),
    ('states', 'white', 'bigint', false, false),
    ('airports', 'ident', 'string', false, true),
    ('airports', 'type', 'string', false, false),
    ('airports', 'name', 'string', false, false),
    ('airports', 'iso_country', 'string', false, false),
    ('airports', 'iata_code', 'string', false, false),
    ('dates', 'date', 'date', false, true),
    ('dates', 'year', 'int', false, false),
    ('dates', 'month', 'int', false, false),
    ('dates', 'day', 'int', false, false),
    ('dates', 'dayofweek', 'int', false, false),
    ('dates', 'dayofyear', 'int', false, false)
), staged(table_name, staged_rows) AS (
  SELECT 'arrivals', count(*) FROM fact
  UNION ALL SELECT 'weather', count(*) FROM weather
  UNION ALL SELECT 'states', count(*) FROM states
  UNION ALL SELECT 'airports', count(*) FROM airports
  UNION ALL SELECT 'dates', count(*) FROM dates
)
SELECT c.table_name, c.column_name, c.data_type, c.is_partition, c.is_key, s.staged_rows
FROM cols c JOIN staged s USING (table_name)

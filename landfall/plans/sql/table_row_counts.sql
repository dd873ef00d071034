SELECT 'arrival_records' AS table_name, count(*) AS row_count FROM arrival_records
UNION ALL SELECT 'city_temperatures', count(*) FROM city_temperatures
UNION ALL SELECT 'city_demographics', count(*) FROM city_demographics
UNION ALL SELECT 'airport_codes', count(*) FROM airport_codes
UNION ALL SELECT 'country_codes', count(*) FROM country_codes
UNION ALL SELECT 'state_codes', count(*) FROM state_codes

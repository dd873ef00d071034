-- uses: fact, weather, states, airports, dates
SELECT 'arrivals' AS table_name, count(*) AS row_count, count(*) >= 1 AS passed FROM fact
UNION ALL SELECT 'weather', count(*), count(*) >= 1 FROM weather
UNION ALL SELECT 'states', count(*), count(*) >= 1 FROM states
UNION ALL SELECT 'airports', count(*), count(*) >= 1 FROM airports
UNION ALL SELECT 'dates', count(*), count(*) >= 1 FROM dates

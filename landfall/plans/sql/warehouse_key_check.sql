-- uses: fact, weather, states, airports, dates
SELECT rule, table_name, column_name, checked, violations, violations = 0 AS passed FROM (
  SELECT 'key' AS rule, 'arrivals' AS table_name, 'cicid' AS column_name, count(*) AS checked, count(*) - count(DISTINCT cicid) AS violations FROM fact
  UNION ALL SELECT 'key', 'dates', 'date', count(*), count(*) - count(DISTINCT date) FROM dates
  UNION ALL SELECT 'key', 'weather', 'country_code', count(*), count(*) - count(DISTINCT country_code) FROM weather
  UNION ALL SELECT 'key', 'states', 'state_code', count(*), count(*) - count(DISTINCT state_code) FROM states
  UNION ALL SELECT 'key', 'airports', 'ident', count(*), count(*) - count(DISTINCT ident) FROM airports
  UNION ALL SELECT 'link', 'arrivals', 'i94res', count(i94res), count(i94res) FILTER (i94res NOT IN (SELECT country_code FROM weather)) FROM fact
  UNION ALL SELECT 'link', 'arrivals', 'i94cit', count(i94cit), count(i94cit) FILTER (i94cit NOT IN (SELECT country_code FROM weather)) FROM fact
  UNION ALL SELECT 'link', 'arrivals', 'i94addr', count(i94addr), count(i94addr) FILTER (i94addr NOT IN (SELECT state_code FROM states WHERE state_code IS NOT NULL)) FROM fact
  UNION ALL SELECT 'link', 'arrivals', 'arrdate', count(arrdate), count(arrdate) FILTER (arrdate NOT IN (SELECT date FROM dates)) FROM fact
  UNION ALL SELECT 'link', 'arrivals', 'depdate', count(depdate), count(depdate) FILTER (depdate NOT IN (SELECT date FROM dates)) FROM fact
)

SELECT 'cicid' AS column_name, count(*) - count("cicid") AS nulls, count(DISTINCT "cicid") AS distinct_values FROM arrival_records
UNION ALL SELECT 'i94yr' AS column_name, count(*) - count("i94yr") AS nulls, count(DISTINCT "i94yr") AS distinct_values FROM arrival_records
UNION ALL SELECT 'i94mon' AS column_name, count(*) - count("i94mon") AS nulls, count(DISTINCT "i94mon") AS distinct_values FROM arrival_records
UNION ALL SELECT 'i94cit' AS column_name, count(*) - count("i94cit") AS nulls, count(DISTINCT "i94cit") AS distinct_values FROM arrival_records
UNION ALL SELECT 'i94res' AS column_name, count(*) - count("i94res") AS nulls, count(DISTINCT "i94res") AS distinct_values FROM arrival_records
UNION ALL SELECT 'i94port' AS column_name, count(*) - count("i94port") AS nulls, count(DISTINCT "i94port") AS distinct_values FROM arrival_records
UNION ALL SELECT 'arrdate' AS column_name, count(*) - count("arrdate") AS nulls, count(DISTINCT "arrdate") AS distinct_values FROM arrival_records
UNION ALL SELECT 'i94mode' AS column_name, count(*) - count("i94mode") AS nulls, count(DISTINCT "i94mode") AS distinct_values FROM arrival_records
UNION ALL SELECT 'i94addr' AS column_name, count(*) - count("i94addr") AS nulls, count(DISTINCT "i94addr") AS distinct_values FROM arrival_records
UNION ALL SELECT 'depdate' AS column_name, count(*) - count("depdate") AS nulls, count(DISTINCT "depdate") AS distinct_values FROM arrival_records
UNION ALL SELECT 'i94bir' AS column_name, count(*) - count("i94bir") AS nulls, count(DISTINCT "i94bir") AS distinct_values FROM arrival_records
UNION ALL SELECT 'i94visa' AS column_name, count(*) - count("i94visa") AS nulls, count(DISTINCT "i94visa") AS distinct_values FROM arrival_records
UNION ALL SELECT 'count' AS column_name, count(*) - count("count") AS nulls, count(DISTINCT "count") AS distinct_values FROM arrival_records
UNION ALL SELECT 'dtadfile' AS column_name, count(*) - count("dtadfile") AS nulls, count(DISTINCT "dtadfile") AS distinct_values FROM arrival_records
UNION ALL SELECT 'visapost' AS column_name, count(*) - count("visapost") AS nulls, count(DISTINCT "visapost") AS distinct_values FROM arrival_records
UNION ALL SELECT 'occup' AS column_name, count(*) - count("occup") AS nulls, count(DISTINCT "occup") AS distinct_values FROM arrival_records
UNION ALL SELECT 'entdepa' AS column_name, count(*) - count("entdepa") AS nulls, count(DISTINCT "entdepa") AS distinct_values FROM arrival_records
UNION ALL SELECT 'entdepd' AS column_name, count(*) - count("entdepd") AS nulls, count(DISTINCT "entdepd") AS distinct_values FROM arrival_records
UNION ALL SELECT 'entdepu' AS column_name, count(*) - count("entdepu") AS nulls, count(DISTINCT "entdepu") AS distinct_values FROM arrival_records
UNION ALL SELECT 'matflag' AS column_name, count(*) - count("matflag") AS nulls, count(DISTINCT "matflag") AS distinct_values FROM arrival_records
UNION ALL SELECT 'biryear' AS column_name, count(*) - count("biryear") AS nulls, count(DISTINCT "biryear") AS distinct_values FROM arrival_records
UNION ALL SELECT 'dtaddto' AS column_name, count(*) - count("dtaddto") AS nulls, count(DISTINCT "dtaddto") AS distinct_values FROM arrival_records
UNION ALL SELECT 'gender' AS column_name, count(*) - count("gender") AS nulls, count(DISTINCT "gender") AS distinct_values FROM arrival_records
UNION ALL SELECT 'insnum' AS column_name, count(*) - count("insnum") AS nulls, count(DISTINCT "insnum") AS distinct_values FROM arrival_records
UNION ALL SELECT 'airline' AS column_name, count(*) - count("airline") AS nulls, count(DISTINCT "airline") AS distinct_values FROM arrival_records
UNION ALL SELECT 'admnum' AS column_name, count(*) - count("admnum") AS nulls, count(DISTINCT "admnum") AS distinct_values FROM arrival_records
UNION ALL SELECT 'fltno' AS column_name, count(*) - count("fltno") AS nulls, count(DISTINCT "fltno") AS distinct_values FROM arrival_records
UNION ALL SELECT 'visatype' AS column_name, count(*) - count("visatype") AS nulls, count(DISTINCT "visatype") AS distinct_values FROM arrival_records

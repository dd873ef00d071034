SELECT
  CAST(cicid AS BIGINT) AS cicid,
  CASE WHEN i94yr > -2147483649 AND i94yr < 2147483648 THEN CAST(trunc(i94yr) AS INTEGER) END AS i94yr,
  CASE WHEN i94mon > -2147483649 AND i94mon < 2147483648 THEN CAST(trunc(i94mon) AS INTEGER) END AS i94mon,
  CASE WHEN i94cit > -2147483649 AND i94cit < 2147483648 THEN CAST(trunc(i94cit) AS INTEGER) END AS i94cit,
  CASE WHEN i94res > -2147483649 AND i94res < 2147483648 THEN CAST(trunc(i94res) AS INTEGER) END AS i94res,
  i94port,
  CASE WHEN i94visa > -2147483649 AND i94visa < 2147483648 THEN CAST(trunc(i94visa) AS INTEGER) END AS i94visa,
  CASE WHEN i94mode > -2147483649 AND i94mode < 2147483648 THEN CAST(trunc(i94mode) AS INTEGER) END AS i94mode,
  CASE WHEN i94bir > -2147483649 AND i94bir < 2147483648 THEN CAST(trunc(i94bir) AS INTEGER) END AS i94bir,
  CASE WHEN arrdate > -2147483649 AND arrdate < 2147483648 AND trunc(arrdate) BETWEEN -715509 AND 2936549
       THEN DATE '1960-01-01' + CAST(trunc(arrdate) AS INTEGER) END AS arrdate,
  CASE WHEN depdate > -2147483649 AND depdate < 2147483648 AND trunc(depdate) BETWEEN -715509 AND 2936549
       THEN DATE '1960-01-01' + CAST(trunc(depdate) AS INTEGER) END AS depdate,
  airline, fltno, visatype, gender, i94addr, is_newer
FROM (SELECT *, 1 AS is_newer FROM arrival_records
      UNION ALL BY NAME SELECT *, 0 AS is_newer FROM earlier_arrival_records)

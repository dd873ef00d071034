-- uses: fact
SELECT DISTINCT arrdate AS date FROM fact
UNION ALL
SELECT DISTINCT depdate FROM fact

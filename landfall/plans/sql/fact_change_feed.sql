-- uses: all_facts
WITH old AS (SELECT DISTINCT ON (cicid) * EXCLUDE is_newer FROM all_facts WHERE is_newer = 0),
new AS (SELECT DISTINCT ON (cicid) * EXCLUDE is_newer FROM all_facts WHERE is_newer = 1)
SELECT CASE WHEN cicid IN (SELECT cicid FROM old) THEN 'update' ELSE 'insert' END AS change, *
FROM (SELECT * FROM new EXCEPT SELECT * FROM old)
UNION ALL
SELECT 'delete', * FROM old WHERE cicid NOT IN (SELECT cicid FROM new)

-- uses: all_facts
SELECT * EXCLUDE (is_newer, version)
FROM (SELECT *, row_number() OVER (PARTITION BY cicid
                                   ORDER BY i94yr DESC NULLS LAST, i94mon DESC NULLS LAST, is_newer DESC) AS version
      FROM all_facts)
WHERE version = 1

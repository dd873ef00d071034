SELECT Code AS code, I94CTRY AS name,
       CASE I94CTRY WHEN 'INVALID: VESTORIA' THEN 'VESTORIA' WHEN 'INVALID: OSTMARK' THEN 'OSTMARK'
            WHEN 'MARQUAND, PRC' THEN 'MARQUAND' WHEN 'TALO-BRISSE' THEN 'TALO BRISSE' ELSE I94CTRY END AS aliased_name
FROM country_codes

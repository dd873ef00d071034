SELECT iso_country, type, count(*) AS airfields, count(iata_code) AS with_iata
FROM airport_codes GROUP BY iso_country, type

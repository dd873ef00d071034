SELECT ident, type, name, iso_country, iata_code
FROM airport_codes
WHERE iata_code IS NOT NULL AND iso_country = 'US'

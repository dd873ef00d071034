SELECT ident, type, name, iso_country, iata_code FROM airport_codes

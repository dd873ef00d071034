SELECT * FROM city_temperatures WHERE starts_with(dt, '2013')

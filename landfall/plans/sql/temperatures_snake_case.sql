SELECT dt, AverageTemperature AS average_temperature,
       AverageTemperatureUncertainty AS average_temperature_uncertainty,
       City AS city, Country AS country, Latitude AS latitude, Longitude AS longitude
FROM city_temperatures

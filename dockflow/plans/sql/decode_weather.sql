SELECT "partition", "offset", date, hour_data, temperature, wind
FROM weather_decoded

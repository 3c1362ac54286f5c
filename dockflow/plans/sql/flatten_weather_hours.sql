SELECT response_id, pos, date, hour_data, temperature, wind FROM weather_hours

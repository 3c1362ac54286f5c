SELECT response_id, date, hour_data, temperature, wind FROM weather_hours WHERE pos = 10

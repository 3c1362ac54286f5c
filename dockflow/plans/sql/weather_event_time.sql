SELECT "partition", "offset", event_time FROM weather_decoded

SELECT make_timestamp((epoch_us(date) // 300000000 - o.i) * 300000000) AS window_start,
       make_timestamp((epoch_us(date) // 300000000 - o.i) * 300000000 + 600000000) AS window_end,
       CAST(date AS DATE) AS meteo_date,
       avg(temperature) AS avg_temperature,
       avg(wind) AS avg_wind
FROM weather_decoded, (VALUES (0), (1)) o(i)
WHERE date IS NOT NULL
GROUP BY 1, 2, 3

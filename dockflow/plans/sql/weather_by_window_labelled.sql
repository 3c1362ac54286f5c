SELECT strftime(make_timestamp((epoch_us(date) // 300000000 - o.i) * 300000000), '%Y-%m-%d %H:%M:%S') AS window_start,
       strftime(make_timestamp((epoch_us(date) // 300000000 - o.i) * 300000000 + 600000000), '%Y-%m-%d %H:%M:%S') AS window_end,
       strftime(date, '%Y-%m-%d') AS date_only,
       avg(temperature) AS avg_temperature,
       avg(wind) AS avg_wind
FROM weather_decoded, (VALUES (0), (1)) o(i)
WHERE date IS NOT NULL
GROUP BY 1, 2, 3

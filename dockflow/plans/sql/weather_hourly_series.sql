WITH w AS (
  SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS messages,
         avg(temperature) AS avg_temperature, avg(wind) AS avg_wind
  FROM weather_decoded WHERE event_time IS NOT NULL GROUP BY 1
), hours AS (
  SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM w
)
SELECT hours.hour_start, coalesce(messages, 0) AS messages, avg_temperature, avg_wind,
       coalesce(messages, 0) > 0 AS has_data
FROM hours LEFT JOIN w USING (hour_start)

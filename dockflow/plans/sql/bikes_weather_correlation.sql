WITH b AS (
  SELECT date_trunc('hour', duedate) AS hour_start, count(*) AS readings, avg(numbikesavailable) AS avg_bikes
  FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY stationcode, duedate ORDER BY "timestamp", "partition", "offset") AS rn FROM station_decoded WHERE stationcode IS NOT NULL AND duedate IS NOT NULL) WHERE rn = 1) WHERE nom_arrondissement_communes = 'Paris' GROUP BY 1
), w AS (
  SELECT date_trunc('hour', event_time) AS hour_start, avg(temperature) AS avg_temperature, avg(wind) AS avg_wind
  FROM weather_decoded WHERE event_time IS NOT NULL GROUP BY 1
), h AS (SELECT b.hour_start, readings, avg_bikes, avg_temperature, avg_wind FROM b JOIN w USING (hour_start))
SELECT count(*) FILTER (WHERE avg_bikes IS NOT NULL AND avg_temperature IS NOT NULL) AS hours,
       corr(avg_bikes, avg_temperature) AS corr_temperature,
       corr(avg_bikes, avg_wind) AS corr_wind,
       regr_slope(avg_bikes, avg_temperature) AS slope_temperature,
       regr_slope(avg_bikes, avg_wind) AS slope_wind
FROM h

WITH r AS (
  SELECT stationcode, date_trunc('hour', duedate) AS hour_start, count(*) AS readings,
         avg(numbikesavailable) AS avg_bikes,
         avg(CASE WHEN capacity > 0 THEN numbikesavailable / capacity END) AS occupancy
  FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY stationcode, duedate ORDER BY "timestamp", "partition", "offset") AS rn FROM station_decoded WHERE stationcode IS NOT NULL AND duedate IS NOT NULL) WHERE rn = 1) WHERE numbikesavailable IS NOT NULL GROUP BY 1, 2
), w AS (
  SELECT date_trunc('hour', event_time) AS hour_start, avg(temperature) AS avg_temperature, avg(wind) AS avg_wind
  FROM weather_decoded WHERE event_time IS NOT NULL GROUP BY 1
)
SELECT r.stationcode, r.hour_start, r.readings, r.avg_bikes, r.occupancy, w.avg_temperature, w.avg_wind
FROM r LEFT JOIN w USING (hour_start)

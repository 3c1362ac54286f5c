WITH r AS (
  SELECT stationcode, duedate, CAST(numbikesavailable AS BIGINT) AS bikes, date_trunc('hour', duedate) AS h
  FROM (
    SELECT *, row_number() OVER (PARTITION BY stationcode, duedate ORDER BY "timestamp", "partition", "offset") AS rn
    FROM station_decoded WHERE stationcode IS NOT NULL AND duedate IS NOT NULL
  )
  WHERE rn = 1 AND nom_arrondissement_communes = 'Paris' AND numbikesavailable >= 0
), moves AS (
  SELECT h, bikes - lag(bikes) OVER (PARTITION BY stationcode ORDER BY duedate) AS change FROM r
), usage AS (
  SELECT h, CAST(coalesce(sum(-change) FILTER (change < 0), 0) AS BIGINT) AS bikes_taken,
         CAST(coalesce(sum(change) FILTER (change > 0), 0) AS BIGINT) AS bikes_returned
  FROM moves GROUP BY h
), newest AS (
  SELECT usage.h, r.stationcode, arg_max(r.bikes, r.duedate) AS bikes
  FROM usage JOIN r ON r.h <= usage.h GROUP BY ALL
), standing AS (
  SELECT h, count(*) AS stations, CAST(sum(bikes) AS BIGINT) AS bikes FROM newest GROUP BY h
), w AS (
  SELECT date_trunc('hour', event_time) AS h, avg(temperature) AS avg_temperature, avg(wind) AS avg_wind
  FROM weather_decoded WHERE event_time IS NOT NULL GROUP BY 1
)
SELECT h AS hour_start, stations, bikes, bikes_taken, bikes_returned, avg_temperature, avg_wind
FROM usage JOIN standing USING (h) LEFT JOIN w USING (h)

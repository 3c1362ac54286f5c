WITH b AS (
  SELECT date_trunc('hour', duedate) AS hour_start, avg(numbikesavailable) AS avg_bikes
  FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY stationcode, duedate ORDER BY "timestamp", "partition", "offset") AS rn FROM station_decoded WHERE stationcode IS NOT NULL AND duedate IS NOT NULL) WHERE rn = 1) WHERE nom_arrondissement_communes = 'Paris' GROUP BY 1
), s AS (
  SELECT date_trunc('hour', event_time) AS hour_start, min(sky) AS sky
  FROM weather_decoded WHERE event_time IS NOT NULL AND sky IS NOT NULL GROUP BY 1
)
SELECT sky, count(*) AS hours, avg(avg_bikes) AS avg_bikes
FROM b JOIN s USING (hour_start)
WHERE avg_bikes IS NOT NULL
GROUP BY sky

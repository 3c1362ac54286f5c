WITH s AS (
  SELECT date_trunc('hour', event_time) AS hour_start,
         regexp_matches(lower(min(sky)), 'pluie|averse') AS rainy
  FROM weather_decoded WHERE event_time IS NOT NULL AND sky IS NOT NULL GROUP BY 1
), b AS (
  SELECT stationcode, date_trunc('hour', duedate) AS hour_start, avg(numbikesavailable) AS bikes
  FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY stationcode, duedate ORDER BY "timestamp", "partition", "offset") AS rn FROM station_decoded WHERE stationcode IS NOT NULL AND duedate IS NOT NULL) WHERE rn = 1) WHERE numbikesavailable IS NOT NULL GROUP BY 1, 2
)
SELECT stationcode,
       count(*) FILTER (WHERE rainy) AS rainy_hours,
       count(*) FILTER (WHERE NOT rainy) AS dry_hours,
       avg(bikes) FILTER (WHERE rainy) AS rainy_bikes,
       avg(bikes) FILTER (WHERE NOT rainy) AS dry_bikes,
       avg(bikes) FILTER (WHERE rainy) - avg(bikes) FILTER (WHERE NOT rainy) AS difference
FROM b JOIN s USING (hour_start)
GROUP BY stationcode
HAVING count(*) FILTER (WHERE rainy) > 0 AND count(*) FILTER (WHERE NOT rainy) > 0

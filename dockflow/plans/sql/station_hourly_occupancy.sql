SELECT stationcode, date_trunc('hour', duedate) AS hour_start, count(*) AS readings,
       avg(numbikesavailable / capacity) AS occupancy
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY stationcode, duedate ORDER BY "timestamp", "partition", "offset") AS rn FROM station_decoded WHERE stationcode IS NOT NULL AND duedate IS NOT NULL) WHERE rn = 1)
WHERE numbikesavailable IS NOT NULL AND capacity > 0
GROUP BY 1, 2

SELECT nom_arrondissement_communes AS commune, date_trunc('hour', duedate) AS hour_start,
       count(DISTINCT stationcode) AS stations, count(*) AS readings, avg(numbikesavailable) AS avg_bikes
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY stationcode, duedate ORDER BY "timestamp", "partition", "offset") AS rn FROM station_decoded WHERE stationcode IS NOT NULL AND duedate IS NOT NULL) WHERE rn = 1)
GROUP BY 1, 2

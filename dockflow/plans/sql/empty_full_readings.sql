SELECT stationcode, CAST(duedate AS DATE) AS day, count(*) AS readings,
       count(*) FILTER (WHERE numbikesavailable = 0) AS empty_readings,
       count(*) FILTER (WHERE numdocksavailable = 0) AS full_readings
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY stationcode, duedate ORDER BY "timestamp", "partition", "offset") AS rn FROM station_decoded WHERE stationcode IS NOT NULL AND duedate IS NOT NULL) WHERE rn = 1)
GROUP BY 1, 2

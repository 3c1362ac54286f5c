SELECT stationcode, duedate, "partition", "offset", numbikesavailable, numdocksavailable, capacity,
       nom_arrondissement_communes, copies
FROM (
  SELECT *, row_number() OVER (PARTITION BY stationcode, duedate ORDER BY "timestamp", "partition", "offset") AS rn,
         count(*) OVER (PARTITION BY stationcode, duedate) AS copies
  FROM station_decoded
  WHERE stationcode IS NOT NULL AND duedate IS NOT NULL
)
WHERE rn = 1

SELECT stationcode, duedate, numbikesavailable, numdocksavailable, capacity, prev_bikes AS prev_numbikesavailable
FROM (
  SELECT *,
         lag(numbikesavailable) OVER w AS prev_bikes,
         lag(numdocksavailable) OVER w AS prev_docks,
         lag(capacity) OVER w AS prev_capacity,
         row_number() OVER w AS k
  FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY stationcode, duedate ORDER BY "timestamp", "partition", "offset") AS rn FROM station_decoded WHERE stationcode IS NOT NULL AND duedate IS NOT NULL) WHERE rn = 1)
  WINDOW w AS (PARTITION BY stationcode ORDER BY duedate)
)
WHERE k = 1
   OR numbikesavailable IS DISTINCT FROM prev_bikes
   OR numdocksavailable IS DISTINCT FROM prev_docks
   OR capacity IS DISTINCT FROM prev_capacity

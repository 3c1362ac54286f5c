SELECT stationcode, duedate, numbikesavailable, numdocksavailable, capacity, nom_arrondissement_communes
FROM (
  SELECT *, row_number() OVER (PARTITION BY stationcode
                               ORDER BY duedate DESC, "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
  FROM station_decoded
  WHERE stationcode IS NOT NULL AND duedate IS NOT NULL
)
WHERE rn = 1

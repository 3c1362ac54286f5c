SELECT response_id, duedate, stationcode, numbikesavailable, numdocksavailable, capacity, nom_arrondissement_communes
FROM station_records
WHERE pos = 10

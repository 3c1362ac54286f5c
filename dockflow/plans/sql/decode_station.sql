SELECT "partition", "offset", duedate, stationcode, numbikesavailable, numdocksavailable, capacity,
       nom_arrondissement_communes
FROM station_decoded

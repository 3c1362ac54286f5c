SELECT response_id, pos, duedate, stationcode, numbikesavailable, numdocksavailable, capacity,
       nom_arrondissement_communes
FROM station_records

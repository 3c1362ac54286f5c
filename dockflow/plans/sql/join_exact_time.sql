SELECT s."partition" AS station_partition, s."offset" AS station_offset,
       w."partition" AS weather_partition, w."offset" AS weather_offset,
       s.duedate, s.numbikesavailable, w.temperature, w.wind
FROM station_decoded s
JOIN weather_decoded w ON w.date = s.duedate
WHERE s.nom_arrondissement_communes = 'Paris'

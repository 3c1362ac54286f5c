SELECT response_id, duedate, stationcode, numbikesavailable, numdocksavailable, capacity, nom_arrondissement_communes
FROM (
  SELECT *, row_number() OVER (PARTITION BY response_id ORDER BY duedate DESC NULLS LAST, pos) - 1 AS rank
  FROM station_records
  WHERE nom_arrondissement_communes = 'Paris' AND is_installed = 'OUI'
)
WHERE rank = 10

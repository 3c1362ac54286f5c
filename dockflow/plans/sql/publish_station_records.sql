SELECT response_id, rank AS pos, duedate, stationcode, numbikesavailable, numdocksavailable, capacity,
       nom_arrondissement_communes
FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY response_id ORDER BY duedate DESC NULLS LAST, pos) - 1 AS INTEGER) AS rank
  FROM station_records
  WHERE nom_arrondissement_communes = 'Paris' AND is_installed = 'OUI'
)
WHERE rank < 500

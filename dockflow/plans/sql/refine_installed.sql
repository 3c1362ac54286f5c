SELECT response_id, pos, stationcode, name, is_installed, is_renting, is_returning, nom_arrondissement_communes
FROM station_records
WHERE nom_arrondissement_communes = 'Paris' AND is_installed = 'OUI'

SELECT strftime(w.date, '%Y-%m-%d') AS date,
       CAST(sum(s.numbikesavailable) AS BIGINT) AS total_bikes_available,
       avg(w.temperature) AS avg_temperature,
       avg(w.wind) AS avg_wind
FROM station_decoded s
JOIN weather_decoded w ON w.date = s.duedate
CROSS JOIN (VALUES (0), (1)) o(i)
WHERE s.nom_arrondissement_communes = 'Paris'
GROUP BY make_timestamp((epoch_us(w.date) // 300000000 - o.i) * 300000000), strftime(w.date, '%Y-%m-%d')

SELECT make_timestamp((epoch_us(duedate) // 600000000) * 600000000) AS window_start,
       make_timestamp((epoch_us(duedate) // 600000000) * 600000000 + 600000000) AS window_end,
       strftime(duedate, '%Y-%m-%d') AS date,
       CAST(sum(numbikesavailable) AS BIGINT) AS num_bikes_available
FROM station_decoded
WHERE nom_arrondissement_communes = 'Paris' AND duedate IS NOT NULL
GROUP BY 1, 2, 3

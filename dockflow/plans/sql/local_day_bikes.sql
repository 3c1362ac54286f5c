SELECT make_timestamp((epoch_us(duedate) // 300000000 - o.i) * 300000000) AS window_start,
       make_timestamp((epoch_us(duedate) // 300000000 - o.i) * 300000000 + 600000000) AS window_end,
       strftime(timezone('Europe/Paris', duedate AT TIME ZONE 'UTC'), '%Y-%m-%d') AS local_date,
       CAST(sum(numbikesavailable) AS BIGINT) AS num_bikes_available
FROM station_decoded, (VALUES (0), (1)) o(i)
WHERE nom_arrondissement_communes = 'Paris' AND duedate IS NOT NULL
GROUP BY 1, 2, 3

-- Each Paris reading in the two 5-minute-aligned 10-minute windows holding it.
SELECT make_timestamp((epoch_us(duedate) // 300000000 - o.i) * 300000000) AS window_start,
       make_timestamp((epoch_us(duedate) // 300000000 - o.i) * 300000000 + 600000000) AS window_end,
       strftime(duedate, '%Y-%m-%d') AS date,
       CAST(sum(numbikesavailable) AS BIGINT) AS num_bikes_available
FROM station_decoded, (VALUES (0), (1)) o(i)
WHERE nom_arrondissement_communes = 'Paris' AND duedate IS NOT NULL
GROUP BY 1, 2, 3

SELECT "partition", "offset",
       make_timestamp((epoch_us(duedate) // 300000000 - o.i) * 300000000) AS window_start,
       make_timestamp((epoch_us(duedate) // 300000000 - o.i) * 300000000 + 600000000) AS window_end
FROM station_decoded, (VALUES (0), (1)) o(i)
WHERE nom_arrondissement_communes = 'Paris' AND duedate IS NOT NULL

SELECT nom_arrondissement_communes AS commune, CAST(duedate AS DATE) AS day,
       CAST(sum(ebike) AS BIGINT) AS ebike, CAST(sum(mechanical) AS BIGINT) AS mechanical,
       CASE WHEN sum(ebike) + sum(mechanical) <> 0 THEN sum(ebike) / (sum(ebike) + sum(mechanical)) END AS ebike_share
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY stationcode, duedate ORDER BY "timestamp", "partition", "offset") AS rn FROM station_decoded WHERE stationcode IS NOT NULL AND duedate IS NOT NULL) WHERE rn = 1)
WHERE mechanical IS NOT NULL AND ebike IS NOT NULL
GROUP BY 1, 2

SELECT window_start, stationcode, max_bikes,
       CAST(dense_rank() OVER (PARTITION BY window_start ORDER BY max_bikes DESC) AS INTEGER) AS rank
FROM (
  SELECT make_timestamp((epoch_us(duedate) // 300000000 - o.i) * 300000000) AS window_start, stationcode,
         max(numbikesavailable) AS max_bikes
  FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY stationcode, duedate ORDER BY "timestamp", "partition", "offset") AS rn FROM station_decoded WHERE stationcode IS NOT NULL AND duedate IS NOT NULL) WHERE rn = 1), (VALUES (0), (1)) o(i)
  WHERE nom_arrondissement_communes = 'Paris' AND numbikesavailable IS NOT NULL
  GROUP BY 1, 2
)

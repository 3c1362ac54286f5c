SELECT day, CAST(rank AS INTEGER) AS rank, stationcode, avg_bikes
FROM (
  SELECT day, stationcode, avg_bikes,
         row_number() OVER (PARTITION BY day ORDER BY avg_bikes DESC, stationcode ASC) AS rank
  FROM (
    SELECT CAST(duedate AS DATE) AS day, stationcode, avg(numbikesavailable) AS avg_bikes
    FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY stationcode, duedate ORDER BY "timestamp", "partition", "offset") AS rn FROM station_decoded WHERE stationcode IS NOT NULL AND duedate IS NOT NULL) WHERE rn = 1)
    WHERE nom_arrondissement_communes = 'Paris' AND numbikesavailable IS NOT NULL
    GROUP BY 1, 2
  )
)
WHERE rank <= 10

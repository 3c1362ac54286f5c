-- Every first message of a Paris station and time, in each of the 288 windows of 24 hours that hold it.
SELECT make_timestamp((epoch_us(duedate) // 300000000 - o.i) * 300000000) AS window_start,
       make_timestamp((epoch_us(duedate) // 300000000 - o.i + 288) * 300000000) AS window_end,
       count(*) AS readings, avg(numbikesavailable) AS avg_bikes,
       avg(CASE WHEN numbikesavailable = 0 THEN 1.0 ELSE 0.0 END) AS empty_share
FROM (
  SELECT *, row_number() OVER (PARTITION BY stationcode, duedate ORDER BY "timestamp", "partition", "offset") AS rn
  FROM station_decoded WHERE stationcode IS NOT NULL AND duedate IS NOT NULL
), range(288) o(i)
WHERE rn = 1 AND nom_arrondissement_communes = 'Paris' AND numbikesavailable >= 0
GROUP BY 1, 2

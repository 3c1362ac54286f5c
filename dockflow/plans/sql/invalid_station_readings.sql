SELECT "partition", "offset", reason
FROM (
  SELECT "partition", "offset",
         CASE
           WHEN NOT is_object THEN 'not_object'
           WHEN stationcode IS NULL THEN 'no_station'
           WHEN duedate IS NULL THEN 'no_time'
           WHEN numbikesavailable IS NULL OR numdocksavailable IS NULL OR capacity IS NULL
                OR numbikesavailable < 0 OR numdocksavailable < 0 OR capacity < 0 THEN 'bad_count'
           WHEN CAST(numbikesavailable AS BIGINT) + numdocksavailable > capacity THEN 'over_capacity'
         END AS reason
  FROM station_decoded
)
WHERE reason IS NOT NULL

-- Runs of zero readings: a run id is the count of non-zero readings before a row.
WITH r AS (
  SELECT stationcode, duedate, numbikesavailable,
         sum(CASE WHEN numbikesavailable <> 0 THEN 1 ELSE 0 END) OVER (PARTITION BY stationcode ORDER BY duedate) AS grp,
         lead(duedate) OVER (PARTITION BY stationcode ORDER BY duedate) AS next_time
  FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY stationcode, duedate ORDER BY "timestamp", "partition", "offset") AS rn FROM station_decoded WHERE stationcode IS NOT NULL AND duedate IS NOT NULL) WHERE rn = 1)
  WHERE numbikesavailable IS NOT NULL
)
SELECT stationcode, min(duedate) AS empty_from, arg_max(next_time, duedate) AS empty_until, count(*) AS readings
FROM r
WHERE numbikesavailable = 0
GROUP BY stationcode, grp

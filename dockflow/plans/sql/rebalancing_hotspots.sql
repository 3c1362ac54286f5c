WITH r AS (
  SELECT stationcode, numbikesavailable, numdocksavailable,
         timezone('Europe/Paris', duedate AT TIME ZONE 'UTC') AS local
  FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY stationcode, duedate ORDER BY "timestamp", "partition", "offset") AS rn FROM station_decoded WHERE stationcode IS NOT NULL AND duedate IS NOT NULL) WHERE rn = 1)
  WHERE numbikesavailable IS NOT NULL AND numdocksavailable IS NOT NULL
), t AS (
  SELECT *, CASE WHEN hour(local) BETWEEN 7 AND 9 THEN 'morning'
                 WHEN hour(local) BETWEEN 17 AND 19 THEN 'evening' END AS peak
  FROM r WHERE isodow(local) BETWEEN 1 AND 5
)
SELECT stationcode, peak, count(*) AS readings,
       count(*) FILTER (WHERE numbikesavailable = 0) / count(*) AS empty_share,
       count(*) FILTER (WHERE numdocksavailable = 0) / count(*) AS full_share
FROM t WHERE peak IS NOT NULL
GROUP BY 1, 2
HAVING count(*) FILTER (WHERE numbikesavailable = 0) / count(*) >= 0.5
    OR count(*) FILTER (WHERE numdocksavailable = 0) / count(*) >= 0.5

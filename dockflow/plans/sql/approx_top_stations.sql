WITH s AS (SELECT stationcode FROM station_decoded WHERE stationcode IS NOT NULL),
     n AS (SELECT count(*) AS n FROM s)
SELECT stationcode, CAST(count(*) AS DOUBLE) AS messages, count(*) / any_value(n.n) AS share
FROM s, n
GROUP BY stationcode
HAVING count(*) > any_value(n.n) * 0.01

WITH s AS (
  SELECT stationcode, max(duedate) AS last_duedate
  FROM station_decoded WHERE stationcode IS NOT NULL AND duedate IS NOT NULL GROUP BY 1
), f AS (SELECT max(last_duedate) AS feed_time FROM s)
SELECT stationcode, last_duedate, (epoch_us(feed_time) - epoch_us(last_duedate)) / 3600000000.0 AS hours_behind
FROM s, f
WHERE last_duedate < feed_time - INTERVAL 6 HOUR

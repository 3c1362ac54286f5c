SELECT "partition", min("offset") AS first_offset, count(*) AS copies,
       (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 1000000.0 AS span_seconds
FROM station_feed
WHERE value IS NOT NULL
GROUP BY "partition", value
HAVING count(*) >= 2

SELECT "partition", "offset", duedate, watermark,
       (epoch_us(watermark) - epoch_us(duedate)) / 1000000.0 AS behind_seconds
FROM (
  SELECT "partition", "offset", duedate,
         max(duedate) OVER (PARTITION BY "partition" ORDER BY "offset"
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 MINUTE AS watermark
  FROM station_decoded
  WHERE duedate IS NOT NULL
)
WHERE duedate < watermark

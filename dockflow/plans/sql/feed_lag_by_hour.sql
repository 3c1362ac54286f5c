SELECT date_trunc('hour', "timestamp") AS hour_start, count(*) AS messages,
       avg((epoch_us("timestamp") - epoch_us(duedate)) / 1000000.0) AS avg_lag_seconds,
       max((epoch_us("timestamp") - epoch_us(duedate)) / 1000000.0) AS max_lag_seconds
FROM station_decoded
WHERE duedate IS NOT NULL
GROUP BY 1

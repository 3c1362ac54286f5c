SELECT topic, date_trunc('minute', "timestamp" AT TIME ZONE 'UTC') AS minute_start, count(*) AS messages,
       CAST(sum(coalesce(octet_length(value), 0)) AS BIGINT) AS value_bytes
FROM (SELECT topic, "timestamp", value FROM station_feed UNION ALL SELECT topic, "timestamp", value FROM weather_feed)
GROUP BY 1, 2

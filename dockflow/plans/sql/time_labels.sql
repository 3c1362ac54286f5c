SELECT "partition", "offset",
       strftime(duedate, '%Y-%m-%d') AS day_label,
       CAST(duedate AS DATE) AS day,
       timezone('Europe/Paris', duedate AT TIME ZONE 'UTC') AS local_time,
       strftime(timezone('Europe/Paris', duedate AT TIME ZONE 'UTC'), '%Y-%m-%d') AS local_day,
       CAST(floor(epoch_us(duedate) / 1000000) AS BIGINT) AS epoch_seconds,
       strftime(make_timestamp(CAST(floor(epoch_us(duedate) / 1000000) AS BIGINT) * 1000000), '%Y-%m-%d') AS day_from_epoch
FROM station_decoded

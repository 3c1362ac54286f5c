-- Weather messages decoded by the same rules as the Spark decoder, in DuckDB.
SELECT "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS "timestamp", value,
{weather_fields},
       obj AS is_object,
       CASE WHEN obj THEN
         CASE json_type(j, '$.text')
           WHEN 'VARCHAR' THEN j ->> '$.text'
           WHEN 'NULL' THEN NULL
           ELSE CAST(json_extract(j, '$.text') AS VARCHAR)
         END
       END AS sky,
       CASE WHEN obj AND json_type(j, '$.date') = 'VARCHAR' AND json_type(j, '$.hour_data') = 'VARCHAR'
                 AND regexp_full_match(j ->> '$.date', '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                 AND regexp_full_match(j ->> '$.hour_data', '[0-9]{1,2}:[0-9]{2}')
            THEN timezone('Europe/Paris', try_strptime((j ->> '$.date') || ' ' || (j ->> '$.hour_data'), '%Y-%m-%d %H:%M'))
                 AT TIME ZONE 'UTC'
       END AS event_time
FROM (
  SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS obj
  FROM (SELECT *, try(json(decode(value))) AS j FROM weather_feed)
)

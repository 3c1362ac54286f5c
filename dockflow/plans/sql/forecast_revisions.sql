-- Each numbered hour entry with its raw day and hour texts, placed in Paris local time.
WITH e AS (
  SELECT response_id, fetched_at, json_extract(b, '$.hour_hour.hour' || i) AS h
  FROM (
    SELECT response_id, fetched_at, b, keys, unnest(range(1, len(keys) + 1)) AS i
    FROM (
      SELECT response_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at, b, json_keys(b, '$.hour_hour') AS keys
      FROM (SELECT response_id, fetched_at, try(json(body)) AS b FROM weather_responses)
      WHERE json_type(b) = 'OBJECT' AND json_type(b, '$.hour_hour') = 'OBJECT'
    )
  )
  WHERE list_contains(keys, 'hour' || i)
), t AS (
  SELECT response_id, fetched_at,
         CASE WHEN json_type(h, '$.date') = 'VARCHAR' AND json_type(h, '$.hour_data') = 'VARCHAR'
                   AND regexp_full_match(h ->> '$.date', '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                   AND regexp_full_match(h ->> '$.hour_data', '[0-9]{1,2}:[0-9]{2}')
              THEN timezone('Europe/Paris', try_strptime((h ->> '$.date') || ' ' || (h ->> '$.hour_data'), '%Y-%m-%d %H:%M'))
                   AT TIME ZONE 'UTC'
         END AS forecast_hour,
         CASE WHEN json_type(h, '$.temperature') IN ('UBIGINT', 'BIGINT')
                   AND TRY_CAST(h ->> '$.temperature' AS BIGINT) BETWEEN -2147483648 AND 2147483647
              THEN CAST(h ->> '$.temperature' AS INTEGER) END AS temperature,
         CASE WHEN json_type(h, '$.wind') IN ('UBIGINT', 'BIGINT')
                   AND TRY_CAST(h ->> '$.wind' AS BIGINT) BETWEEN -2147483648 AND 2147483647
              THEN CAST(h ->> '$.wind' AS INTEGER) END AS wind
  FROM e
  WHERE json_type(h) = 'OBJECT'
)
SELECT forecast_hour,
       count(DISTINCT response_id) AS responses,
       list(temperature ORDER BY fetched_at, response_id)[1] AS first_temperature,
       list(temperature ORDER BY fetched_at DESC, response_id DESC)[1] AS last_temperature,
       max(temperature) - min(temperature) AS temperature_range,
       max(wind) - min(wind) AS wind_range
FROM t
WHERE forecast_hour IS NOT NULL
GROUP BY forecast_hour

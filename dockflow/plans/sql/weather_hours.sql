-- Every numbered hour hour1..hourN of every weather response whose body is a
-- JSON object with a non-empty hour_hour object of N keys; pos = i - 1.
SELECT response_id, pos, {weather_fields}
FROM (
  SELECT response_id, pos, j, coalesce(json_type(j) = 'OBJECT', false) AS obj
  FROM (
    SELECT response_id, CAST(i - 1 AS INTEGER) AS pos, json_extract(b, '$.hour_hour.hour' || i) AS j,
           list_contains(keys, 'hour' || i) AS present
    FROM (
      SELECT response_id, b, keys, unnest(range(1, len(keys) + 1)) AS i
      FROM (
        SELECT response_id, b, json_keys(b, '$.hour_hour') AS keys
        FROM (SELECT response_id, try(json(body)) AS b FROM weather_responses)
        WHERE json_type(b) = 'OBJECT' AND json_type(b, '$.hour_hour') = 'OBJECT'
      )
    )
  )
  WHERE present
)

SELECT response_id, n_keys, missing
FROM (
  SELECT response_id, CAST(len(keys) AS INTEGER) AS n_keys,
         CAST(list_filter(range(1, len(keys) + 1), lambda x: NOT list_contains(keys, 'hour' || x)) AS INTEGER[]) AS missing
  FROM (
    SELECT response_id, json_keys(b, '$.hour_hour') AS keys
    FROM (SELECT response_id, try(json(body)) AS b FROM weather_responses)
    WHERE json_type(b) = 'OBJECT' AND json_type(b, '$.hour_hour') = 'OBJECT'
  )
  WHERE len(keys) > 0
)
WHERE len(missing) > 0

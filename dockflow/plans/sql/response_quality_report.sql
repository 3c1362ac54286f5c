-- Entries lacking a message field: the entry is not an object or misses one of the keys.
SELECT 'station' AS source, response_id, http_status, coalesce(json_type(b) = 'OBJECT', false) AS is_json,
       CASE WHEN nonempty THEN CAST(n AS INTEGER) END AS entries,
       CASE WHEN nonempty THEN CAST(len(list_filter(range(n), lambda i: NOT coalesce(
         list_has_all(json_keys(json_extract(b, '$.records[' || i || '].fields')),
                      ['duedate', 'stationcode', 'numbikesavailable', 'numdocksavailable', 'capacity',
                       'nom_arrondissement_communes'])
         AND json_type(json_extract(b, '$.records[' || i || '].fields')) = 'OBJECT', false))) AS INTEGER)
       END AS incomplete
FROM (
  SELECT *, coalesce(json_type(b) = 'OBJECT' AND json_type(b, '$.records') = 'ARRAY' AND n > 0, false) AS nonempty
  FROM (
    SELECT response_id, http_status, b, CAST(coalesce(json_array_length(b, '$.records'), 0) AS BIGINT) AS n
    FROM (SELECT response_id, http_status, try(json(body)) AS b FROM station_responses)
  )
)
UNION ALL
SELECT 'weather', response_id, http_status, coalesce(json_type(b) = 'OBJECT', false),
       CASE WHEN nonempty THEN CAST(len(keys) AS INTEGER) END,
       CASE WHEN nonempty THEN CAST(len(list_filter(keys, lambda k: NOT coalesce(
         list_has_all(json_keys(json_extract(b, '$.hour_hour."' || k || '"')),
                      ['date', 'hour_data', 'temperature', 'wind'])
         AND json_type(json_extract(b, '$.hour_hour."' || k || '"')) = 'OBJECT', false))) AS INTEGER)
       END
FROM (
  SELECT *, coalesce(json_type(b) = 'OBJECT' AND json_type(b, '$.hour_hour') = 'OBJECT' AND len(keys) > 0, false)
         AS nonempty
  FROM (
    SELECT response_id, http_status, b, json_keys(b, '$.hour_hour') AS keys
    FROM (SELECT response_id, http_status, try(json(body)) AS b FROM weather_responses)
  )
)

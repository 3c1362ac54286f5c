-- Every record of every station response whose body is a JSON object with a
-- non-empty records array: pos is the array index, j the record's fields object.
SELECT response_id, fetched_at, pos, {station_fields}
FROM (
  SELECT response_id, fetched_at, pos, j, coalesce(json_type(j) = 'OBJECT', false) AS obj
  FROM (
    SELECT response_id, fetched_at, CAST(i AS INTEGER) AS pos,
           json_extract(json_extract(b, '$.records[' || i || ']'), '$.fields') AS j
    FROM (
      SELECT response_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at, b,
             unnest(range(CAST(json_array_length(b, '$.records') AS BIGINT))) AS i
      FROM (SELECT response_id, fetched_at, try(json(body)) AS b FROM station_responses)
      WHERE json_type(b) = 'OBJECT' AND json_type(b, '$.records') = 'ARRAY'
    )
  )
)

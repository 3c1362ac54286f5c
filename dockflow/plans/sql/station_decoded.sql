-- Station messages decoded by the same rules as the Spark decoder, in DuckDB:
-- exact-case keys; a JSON integer within 32 bits for counts; text as is and a
-- number as its text for strings; an ISO date-time with offset or Z, a bare
-- 'yyyy-M-d' (midnight UTC) or epoch seconds for duedate; all NULL when the
-- value is not a JSON object.
SELECT "partition", "offset", "timestamp" AT TIME ZONE 'UTC' AS "timestamp", value,
{station_fields},
       obj AS is_object
FROM (
  SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS obj
  FROM (SELECT *, try(json(decode(value))) AS j FROM station_feed)
)

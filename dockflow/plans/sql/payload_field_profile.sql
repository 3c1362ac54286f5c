WITH m AS (
  SELECT topic, "timestamp" AT TIME ZONE 'UTC' AS t, try(json(decode("value"))) AS j
  FROM (SELECT topic, "timestamp", "value" FROM station_feed UNION ALL SELECT topic, "timestamp", "value" FROM weather_feed)
), o AS (
  SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS obj FROM m
), f AS (
  SELECT topic, t, unnest(list_distinct(json_keys(j))) AS field, j FROM o WHERE obj
  UNION ALL SELECT topic, t, NULL, NULL FROM o WHERE NOT obj
), typed AS (
  SELECT topic, t, field, CASE WHEN field IS NULL THEN 'not_object' ELSE
    CASE json_type(j, '/' || replace(replace(field, '~', '~0'), '/', '~1'))
      WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
      WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END END AS json_type
  FROM f
)
SELECT topic, field, json_type, count(*) AS messages, min(t) AS first_seen, max(t) AS last_seen
FROM typed GROUP BY topic, field, json_type

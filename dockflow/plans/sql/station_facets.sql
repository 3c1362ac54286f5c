-- Each record's fields object, one row per facet, valued by the field's JSON text.
WITH r AS (
  SELECT json_extract(json_extract(b, '$.records[' || i || ']'), '$.fields') AS f
  FROM (
    SELECT b, unnest(range(CAST(json_array_length(b, '$.records') AS BIGINT))) AS i
    FROM (SELECT try(json(body)) AS b FROM station_responses)
    WHERE json_type(b) = 'OBJECT' AND json_type(b, '$.records') = 'ARRAY'
  )
), v AS (
  SELECT unnest(['name', 'is_installed', 'is_renting', 'is_returning', 'nom_arrondissement_communes', 'duedate'])
         AS facet, f
  FROM r
)
SELECT facet,
       CASE json_type(f, '$.' || facet)
         WHEN 'VARCHAR' THEN f ->> ('$.' || facet)
         WHEN 'NULL' THEN NULL
         ELSE CAST(json_extract(f, '$.' || facet) AS VARCHAR)
       END AS value,
       count(*) AS n
FROM v
GROUP BY 1, 2

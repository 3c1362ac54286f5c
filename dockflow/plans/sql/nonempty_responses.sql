SELECT 'station' AS source, response_id, CAST(json_array_length(b, '$.records') AS INTEGER) AS entries
FROM (SELECT response_id, try(json(body)) AS b FROM station_responses)
WHERE json_type(b) = 'OBJECT' AND json_type(b, '$.records') = 'ARRAY' AND json_array_length(b, '$.records') > 0
UNION ALL
SELECT 'weather', response_id, CAST(len(json_keys(b, '$.hour_hour')) AS INTEGER)
FROM (SELECT response_id, try(json(body)) AS b FROM weather_responses)
WHERE json_type(b) = 'OBJECT' AND json_type(b, '$.hour_hour') = 'OBJECT' AND len(json_keys(b, '$.hour_hour')) > 0

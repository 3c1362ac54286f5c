SELECT response_id, rank, pos, duedate, stationcode
FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY response_id ORDER BY duedate DESC NULLS LAST, pos) - 1 AS INTEGER) AS rank
  FROM station_records
)
WHERE rank < 500

SELECT run_id, window_start AT TIME ZONE 'UTC' AS window_start, window_end AT TIME ZONE 'UTC' AS window_end, date,
       num_bikes_available, batch_id
FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, window_start, date ORDER BY batch_id DESC) AS rn
  FROM availability_log
)
WHERE rn = 1

SELECT DISTINCT run_id, batch_id, window_start AT TIME ZONE 'UTC' AS window_start,
       window_end AT TIME ZONE 'UTC' AS window_end, date, num_bikes_available
FROM availability_log

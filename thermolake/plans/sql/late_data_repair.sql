SELECT id, window_start,
       count(*) FILTER (lateness = 'late_dropped') AS dropped_count,
       min(temperature) FILTER (lateness <> 'late_dropped') AS live_min_temperature,
       min(temperature) AS min_temperature, max(epoch_s) AS max_epoch_s
FROM timed_readings
GROUP BY id, window_start
HAVING dropped_count > 0

SELECT seq AS last_seq, id, window_start, if(lateness = 'on_time', 'on_time', 'late') AS kind,
       max(epoch_s) OVER so_far AS max_epoch_s, min(temperature) OVER so_far AS min_temperature
FROM timed_readings
WHERE lateness <> 'late_dropped'
WINDOW so_far AS (PARTITION BY id, window_start ORDER BY seq)
QUALIFY kind = 'late' OR seq = max(seq) OVER (PARTITION BY id, window_start, lateness)

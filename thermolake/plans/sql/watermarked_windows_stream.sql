SELECT id, make_timestamp(window_start * 1000000) AS window_start, count(*) AS reading_count,
       max(epoch_s) AS max_epoch_s, min(temperature) AS min_temperature
FROM timed_readings
WHERE lateness = 'on_time'
GROUP BY ALL

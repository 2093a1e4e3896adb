SELECT id, count(*) AS reading_count, count(*) FILTER (epoch_s < newest_s) AS violation_count,
       coalesce(max(newest_s - epoch_s) FILTER (epoch_s < newest_s), 0) AS max_behind_s
FROM timed_readings
GROUP BY id

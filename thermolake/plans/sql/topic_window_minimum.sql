SELECT id, window_start, max(epoch_s) AS max_epoch_s, min(temperature) AS min_temperature
FROM topic_readings
WHERE watermark_s IS NULL OR window_start + 15 + 60 > watermark_s
GROUP BY id, window_start

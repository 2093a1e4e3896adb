SELECT date_trunc('hour', make_timestamp(epoch_us(sensor_messages.arrived_at))) AS hour_start,
       count(DISTINCT seq) AS message_count,
       count(*) - message_count AS redelivered_count,
       count(DISTINCT seq) FILTER (id IS NULL) AS malformed_count,
       count(DISTINCT seq) FILTER (watermark_s - window_start - 15 BETWEEN 0 AND 59) AS late_count,
       count(DISTINCT seq) FILTER (watermark_s - window_start - 15 >= 60) AS dropped_count
FROM topic_readings
RIGHT JOIN sensor_messages USING (seq)
GROUP BY hour_start

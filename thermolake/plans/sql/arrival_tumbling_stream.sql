SELECT id,
       time_bucket(INTERVAL 15 SECOND, make_timestamp(epoch_us(arrived_at)),
                   TIMESTAMP '1970-01-01 00:00:03') AS window_start,
       count(*) AS reading_count, max(epoch_s) AS max_epoch_s, min(temperature) AS min_temperature
FROM readings
GROUP BY id, window_start

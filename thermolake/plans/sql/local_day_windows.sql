SELECT id, CAST(make_timestamp(epoch_s * 1000000) + INTERVAL 8 HOUR AS DATE) AS local_day,
       count(*) AS reading_count, max(epoch_s) AS max_epoch_s, min(temperature) AS min_temperature
FROM readings
GROUP BY id, local_day

SELECT id, CAST(make_timestamp(epoch_s * 1000000) + INTERVAL 8 HOUR AS DATE) AS local_day,
       count(*) AS reading_count, avg(temperature) AS temp_avg,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       coalesce(max(temperature, 2)[2], 0) AS second_temperature,
       count(*) FILTER (temperature > 30) AS high_count,
       count(*) FILTER (abs(temperature - last_temperature) > 10) AS jump_count,
       count(*) FILTER (last_epoch_s IS NULL OR epoch_s - last_epoch_s > 30) AS session_count
FROM compared_readings
GROUP BY id, local_day

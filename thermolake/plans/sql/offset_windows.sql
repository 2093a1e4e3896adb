SELECT id, CAST(floor((epoch_s - 3) / 15) AS BIGINT) * 15 + 3 AS window_start,
       count(*) AS reading_count, max(epoch_s) AS max_epoch_s, min(temperature) AS min_temperature
FROM readings
GROUP BY ALL

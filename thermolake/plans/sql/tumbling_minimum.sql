SELECT id, CAST(floor(epoch_s / 15) AS BIGINT) * 15 AS window_start,
       max(epoch_s) AS max_epoch_s, min(temperature) AS min_temperature,
       first(seq ORDER BY temperature, seq) AS coldest_seq,
       first(epoch_s ORDER BY temperature, seq) AS coldest_epoch_s
FROM readings
GROUP BY id, window_start

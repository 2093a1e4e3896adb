SELECT id, min(temperature) AS min_temperature,
       first(seq ORDER BY temperature, seq) AS coldest_seq,
       first(epoch_s ORDER BY temperature, seq) AS coldest_epoch_s,
       max(epoch_s) AS max_epoch_s, count(*) AS reading_count
FROM readings
GROUP BY id

SELECT seq, id,
       min(temperature) OVER so_far AS min_temperature,
       (min({'t': temperature, 's': seq, 'e': epoch_s}) OVER so_far).e AS coldest_epoch_s,
       max(epoch_s) OVER so_far AS max_epoch_s
FROM file_readings
WHERE starts_with(id, 's1')
WINDOW so_far AS (PARTITION BY id ORDER BY seq)

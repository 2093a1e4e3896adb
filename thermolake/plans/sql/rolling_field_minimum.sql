SELECT seq, id, first_value(epoch_s) OVER so_far AS first_epoch_s,
       min(temperature) OVER so_far AS min_temperature
FROM readings
WINDOW so_far AS (PARTITION BY id ORDER BY seq)

SELECT *,
       lag(temperature) OVER measured AS last_temperature,
       lag(epoch_s) OVER measured AS last_epoch_s,
       lead(epoch_s) OVER measured AS next_epoch_s
FROM readings
WINDOW measured AS (PARTITION BY id ORDER BY epoch_s, seq)

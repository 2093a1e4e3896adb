SELECT seq, id, ts, count(*) OVER frame AS id_cnt, avg(temperature) OVER frame AS temp_avg
FROM file_readings
WHERE newest_s IS NULL OR epoch_s >= newest_s - 2
WINDOW frame AS (PARTITION BY id ORDER BY epoch_s, seq ROWS 2 PRECEDING)

SELECT seq, id, make_timestamp(epoch_s * 1000000) AS ts, count(*) OVER frame AS id_cnt,
       avg(temperature) OVER frame AS temp_avg
FROM readings
WINDOW frame AS (PARTITION BY id ORDER BY epoch_s, seq ROWS 2 PRECEDING)

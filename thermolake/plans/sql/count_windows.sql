SELECT id, window_no, max(seq) AS last_seq, max(epoch_s) AS max_epoch_s,
       min(temperature) AS min_temperature
FROM (
    SELECT *, (row_number() OVER (PARTITION BY id ORDER BY seq) + 2) // 3 AS window_no FROM readings
)
GROUP BY id, window_no
HAVING count(*) = 3

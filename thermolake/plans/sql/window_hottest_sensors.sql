WITH peaks AS (
    SELECT *, CAST(floor(epoch_s / 10) AS BIGINT) * 10 AS window_start
    FROM readings
    QUALIFY row_number() OVER (PARTITION BY window_start, id ORDER BY temperature DESC, seq) = 1
)
SELECT window_start,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY temperature DESC, seq) AS INTEGER)
           AS temp_rank,
       id, temperature AS peak_temperature
FROM peaks
QUALIFY temp_rank <= 2

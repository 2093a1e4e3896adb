WITH kept AS (
    SELECT *, epoch_s - lag(epoch_s) OVER (PARTITION BY id ORDER BY epoch_s, seq) AS gap_s
    FROM timed_readings
    WHERE newest_s IS NULL OR epoch_s >= newest_s - 63
)
SELECT id, min(epoch_s) AS session_start, max(epoch_s) + 30 AS session_end,
       count(*) AS reading_count, min(temperature) AS min_temperature
FROM (
    SELECT *, count(*) FILTER (gap_s > 30) OVER (PARTITION BY id ORDER BY epoch_s, seq) AS session_no
    FROM kept
)
GROUP BY id, session_no

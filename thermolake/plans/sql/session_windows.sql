SELECT id, min(epoch_s) AS session_start, max(epoch_s) + 30 AS session_end,
       count(*) AS reading_count, min(temperature) AS min_temperature
FROM (
    SELECT *, count(*) FILTER (epoch_s - last_epoch_s > 30)
                  OVER (PARTITION BY id ORDER BY epoch_s, seq) AS session_no
    FROM compared_readings
)
GROUP BY id, session_no

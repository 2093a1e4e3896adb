SELECT *,
       CASE WHEN window_start + 15 + 60 <= newest_s - 3 THEN 'late_dropped'
            WHEN window_start + 15 <= newest_s - 3 THEN 'late_accepted'
            ELSE 'on_time' END AS lateness
FROM (
    SELECT *, CAST(floor(epoch_s / 15) AS BIGINT) * 15 AS window_start,
           max(epoch_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS newest_s
    FROM readings
)

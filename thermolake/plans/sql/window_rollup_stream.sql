SELECT id, CAST(floor(epoch_s / 3600) AS BIGINT) * 3600 AS hour_start,
       count(DISTINCT floor(epoch_s / 10)) AS window_count, count(*) AS reading_count,
       avg(temperature) AS temp_avg, max(window_avg) AS peak_window_avg
FROM (
    SELECT *, avg(temperature) OVER (PARTITION BY id, floor(epoch_s / 10)) AS window_avg
    FROM readings
)
GROUP BY id, hour_start

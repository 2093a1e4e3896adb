SELECT id, window_start, count(*) AS reading_count, max(epoch_s) AS max_epoch_s,
       min(temperature) AS min_temperature
FROM (
    SELECT *, CAST(floor(epoch_s / 5) AS BIGINT) * 5 - unnest([0, 5, 10]) AS window_start
    FROM readings
)
GROUP BY id, window_start

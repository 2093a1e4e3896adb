SELECT id, window_start, count(*) AS reading_count, max(epoch_s) AS max_epoch_s,
       min(temperature) AS min_temperature
FROM (
    SELECT *,
           time_bucket(INTERVAL 5 SECOND, make_timestamp(epoch_us(arrived_at)),
                       TIMESTAMP '1970-01-01 00:00:03')
               - to_seconds(unnest([0, 5, 10])) AS window_start
    FROM readings
)
GROUP BY id, window_start

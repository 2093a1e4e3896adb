SELECT id, make_timestamp(end_s * 1000000) AS window_end, count(*) AS id_cnt,
       avg(temperature) AS temp_avg, min(ts) AS ts_min
FROM (SELECT *, CAST(floor(epoch_s / 10) AS BIGINT) * 10 + 10 AS end_s FROM file_readings)
WHERE newest_s IS NULL OR end_s > newest_s - 2
GROUP BY id, end_s

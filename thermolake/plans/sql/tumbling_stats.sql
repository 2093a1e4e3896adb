SELECT id, make_timestamp((CAST(floor(epoch_s / 10) AS BIGINT) + 1) * 10000000) AS window_end,
       count(*) AS id_cnt, avg(temperature) AS temp_avg,
       make_timestamp(min(epoch_s) * 1000000) AS ts_min
FROM readings
GROUP BY id, window_end

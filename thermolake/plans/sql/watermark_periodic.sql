SELECT time_bucket(INTERVAL 500 MILLISECOND, make_timestamp(epoch_us(arrived_at)))
           + INTERVAL 500 MILLISECOND AS emitted_at,
       count(*) AS reading_count,
       max(max(epoch_s)) OVER (ORDER BY emitted_at) - 60 AS watermark_s
FROM readings
GROUP BY emitted_at

SELECT seq, id, epoch_s, temperature, make_timestamp(epoch_us(arrived_at)) AS arrived_at,
       CAST(floor(epoch_s / 15) AS BIGINT) * 15 AS window_start,
       max(epoch_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3
           AS watermark_s
FROM checked_records
WHERE feed = 'topic' AND status = 'ok'

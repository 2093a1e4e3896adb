SELECT seq, id, epoch_s,
       max(epoch_s) FILTER (id = 'sensor_1') OVER (ORDER BY seq) - 60 AS watermark_s,
       coalesce(epoch_s <= watermark_s, false) AS is_late
FROM readings

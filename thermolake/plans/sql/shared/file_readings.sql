SELECT seq, id, epoch_s, temperature, make_timestamp(epoch_s * 1000000) AS ts,
       max(epoch_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_s
FROM checked_records
WHERE feed = 'file' AND status = 'ok'

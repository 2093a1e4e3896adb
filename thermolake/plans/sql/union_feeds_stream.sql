SELECT feed, seq, id, epoch_s, temperature
FROM checked_records
WHERE feed IN ('file', 'topic') AND status = 'ok'
UNION ALL
SELECT 'tick', seq, id, (epoch_ms - (epoch_ms % 1000 + 1000) % 1000) // 1000, temperature
FROM sensor_ticks

SELECT 'jump' AS kind, seq, id, epoch_s AS alert_epoch_s
FROM compared_readings
WHERE abs(temperature - last_temperature) > 10
UNION ALL
SELECT 'rise', seq, id, alert_epoch_s FROM lasting_rises
UNION ALL
SELECT 'silence', seq, id, epoch_s + 60
FROM compared_readings
WHERE next_epoch_s IS NULL OR next_epoch_s > epoch_s + 60

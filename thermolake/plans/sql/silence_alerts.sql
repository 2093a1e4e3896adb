SELECT id, epoch_s AS last_epoch_s, epoch_s + 60 AS alert_epoch_s, next_epoch_s AS resumed_epoch_s
FROM compared_readings
WHERE next_epoch_s IS NULL OR next_epoch_s > epoch_s + 60

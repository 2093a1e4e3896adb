SELECT id, epoch_s AS last_epoch_s, epoch_s + 60 AS alert_epoch_s
FROM timed_readings
WHERE newest_s IS NULL OR epoch_s >= newest_s - 3
QUALIFY coalesce(lead(epoch_s) OVER (PARTITION BY id ORDER BY epoch_s, seq) > epoch_s + 60, true)
    AND epoch_s + 60 < max(epoch_s) OVER () - 3

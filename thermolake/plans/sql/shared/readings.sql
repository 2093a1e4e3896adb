SELECT *
FROM sensor_readings
WHERE id IS NOT NULL AND epoch_s BETWEEN -9999999999 AND 9999999999 AND isfinite(temperature)

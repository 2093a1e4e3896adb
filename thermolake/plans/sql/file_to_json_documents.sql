SELECT id, CAST(epoch_s AS VARCHAR) AS timestamp_text, temperature_text
FROM spelled_readings
WHERE feed = 'file'

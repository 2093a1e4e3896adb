SELECT 'sensor_temp' AS hash_name, id, arg_max(temperature_text, seq) AS temperature_text
FROM spelled_readings
WHERE feed = 'file'
GROUP BY id

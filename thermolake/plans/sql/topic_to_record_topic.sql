SELECT seq, 'sinktest' AS topic,
       'SensorReading(' || concat_ws(',', id, epoch_s, temperature_text) || ')' AS payload
FROM spelled_readings
WHERE feed = 'tabbed topic'

SELECT seq, id || ' temperature' AS label FROM sensor_readings

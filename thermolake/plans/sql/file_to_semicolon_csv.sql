SELECT id, temperature FROM file_readings

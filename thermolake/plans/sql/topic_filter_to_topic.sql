SELECT seq, 's1,' || temperature_text AS payload
FROM spelled_readings
WHERE feed = 'topic' AND id = 's1'

SELECT seq, if(temperature > 30, 'major', 'minor') AS route, id, epoch_s, temperature
FROM topic_readings

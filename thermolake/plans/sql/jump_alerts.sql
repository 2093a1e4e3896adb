SELECT seq, id, epoch_s, last_temperature, temperature AS new_temperature
FROM compared_readings
WHERE abs(temperature - last_temperature) > 10

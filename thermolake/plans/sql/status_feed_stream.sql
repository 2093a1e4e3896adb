SELECT seq, id, if(is_high, temperature, NULL) AS temperature,
       if(is_high, 'warning', 'healthy') AS status
FROM (SELECT *, temperature > 30 AND NOT isnan(temperature) AS is_high FROM sensor_readings)

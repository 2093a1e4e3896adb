SELECT seq, id, lag(temperature, 1, 0) OVER (PARTITION BY id ORDER BY seq) AS last_temperature,
       temperature AS new_temperature
FROM readings
QUALIFY abs(new_temperature - last_temperature) > 10

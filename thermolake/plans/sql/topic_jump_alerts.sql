SELECT seq, id, lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS last_temperature,
       temperature AS new_temperature
FROM topic_readings
QUALIFY abs(new_temperature - last_temperature) > 10

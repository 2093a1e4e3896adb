SELECT id, count(*) AS reading_count, arg_max(temperature, seq) AS last_temperature,
       count(*) FILTER (abs(temperature - previous) > 10) AS alert_count
FROM (SELECT *, lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS previous FROM topic_readings)
GROUP BY id

SELECT first(seq ORDER BY epoch_s, seq) AS first_seq, id, min(epoch_s) AS start_epoch_s,
       max(epoch_s) AS end_epoch_s, count(*) AS reading_count, max(temperature) AS peak_temperature
FROM (
    SELECT *, count(*) FILTER (temperature <= 30 OR epoch_s - last_epoch_s > 30)
                  OVER (PARTITION BY id ORDER BY epoch_s, seq) AS episode_no
    FROM compared_readings
)
WHERE temperature > 30
GROUP BY id, episode_no

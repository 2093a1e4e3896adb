SELECT seq, id, epoch_s, temperature,
       CASE WHEN low_temperature IS NULL THEN 'no_history'
            WHEN low_temperature - temperature > 10 THEN 'below'
            WHEN temperature - high_temperature > 10 THEN 'above' END AS kind,
       low_temperature, high_temperature
FROM topic_readings
LEFT JOIN (
    SELECT id, sorted[k] AS low_temperature, sorted[-k] AS high_temperature
    FROM (
        SELECT id, list(temperature ORDER BY temperature) AS sorted,
               CAST(ceil(count(*) / 20) AS BIGINT) AS k
        FROM readings
        GROUP BY id
    )
) USING (id)
WHERE kind IS NOT NULL

SELECT seq, id, epoch_s + 10 AS alert_epoch_s
FROM (SELECT *, coalesce(temperature > last_temperature, false) AS rising FROM compared_readings)
WINDOW measured AS (PARTITION BY id ORDER BY epoch_s, seq)
QUALIFY rising AND NOT lag(rising) OVER measured
    AND coalesce(
        min(if(rising, NULL, epoch_s))
            OVER (measured ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) >= epoch_s + 10,
        true)

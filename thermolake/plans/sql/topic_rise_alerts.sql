SELECT seq, id, clock + INTERVAL 10 SECOND AS alert_at,
       '传感器' || id || '温度连续10秒上升' AS message
FROM (
    SELECT *, max(arrived_at) OVER (ORDER BY seq) AS clock,
           coalesce(temperature > lag(temperature) OVER (PARTITION BY id ORDER BY seq), false)
               AS rising
    FROM topic_readings
)
WINDOW received AS (PARTITION BY id ORDER BY seq)
QUALIFY rising AND NOT lag(rising) OVER received
    AND coalesce(
        first_value(if(rising, NULL, clock) IGNORE NULLS)
            OVER (received ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) >= alert_at,
        true)

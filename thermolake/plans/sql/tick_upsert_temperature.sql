SELECT id, arg_max(temperature, seq) AS temperature FROM sensor_ticks GROUP BY id
UNION ALL
SELECT id, temperature FROM sensor_temp ANTI JOIN sensor_ticks USING (id)

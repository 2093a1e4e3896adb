SELECT id, count(*) AS row_count,
       count(*) - count(*) FILTER (epoch_s BETWEEN -9999999999 AND 9999999999)
           AS bad_timestamp_count,
       count(*) - count(finite) AS bad_temperature_count,
       count(finite) > 1 AND count(DISTINCT finite) = 1 AS is_stuck
FROM (SELECT *, if(isfinite(temperature), temperature, NULL) AS finite FROM sensor_readings)
GROUP BY id

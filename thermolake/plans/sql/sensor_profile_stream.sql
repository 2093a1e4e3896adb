SELECT id, arg_max(temperature, seq) AS last_temperature,
       array_to_string(list_reverse(arg_max(epoch_s, seq, 3)), ',') AS recent_epochs,
       max(epoch_s) AS max_epoch_s, min(temperature) AS min_temperature
FROM readings
GROUP BY id

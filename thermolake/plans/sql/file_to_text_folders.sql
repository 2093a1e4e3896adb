SELECT unnest(['tsv', 'records']) AS folder,
       unnest([concat_ws(chr(9), id, epoch_s, temperature_text),
               'SensorReading(' || concat_ws(',', id, epoch_s, temperature_text) || ')']) AS line
FROM spelled_readings
WHERE feed = 'file'

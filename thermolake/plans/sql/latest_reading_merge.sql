SELECT id, seq, epoch_s, temperature
FROM readings
QUALIFY row_number() OVER (PARTITION BY id ORDER BY epoch_s DESC, seq DESC) = 1

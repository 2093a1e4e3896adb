SELECT seq, make_timestamp(epoch_us(arrived_at)) AS arrived_at, status, id, epoch_s, temperature
FROM checked_records
WHERE feed = 'topic'

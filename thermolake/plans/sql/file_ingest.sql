SELECT seq, status, id, epoch_s, temperature FROM checked_records WHERE feed = 'file'

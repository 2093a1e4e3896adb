SELECT seq, id, alert_epoch_s FROM lasting_rises

SELECT seq, id, epoch_s, temperature FROM topic_readings WHERE window_start + 15 + 60 <= watermark_s

SELECT seq, id, window_start + 15 AS window_end, newest_s - 3 AS watermark_s, lateness
FROM timed_readings

SELECT 'tumble' AS kind, min(seq) AS seq, id, make_timestamp(end_s * 1000000) AS ts,
       count(*) AS id_cnt, avg(temperature) AS temp_avg, min(kept.ts) AS ts_min
FROM (SELECT *, CAST(floor(epoch_s / 10) AS BIGINT) * 10 + 10 AS end_s FROM file_readings) AS kept
WHERE newest_s IS NULL OR end_s > newest_s - 2
GROUP BY id, end_s
UNION ALL
SELECT 'over', seq, id, ts, count(*) OVER frame, avg(temperature) OVER frame, min(ts) OVER frame
FROM file_readings
WHERE newest_s IS NULL OR epoch_s >= newest_s - 2
WINDOW frame AS (PARTITION BY id ORDER BY epoch_s, seq ROWS 2 PRECEDING)

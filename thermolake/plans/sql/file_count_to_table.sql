SELECT id, coalesce(counted.cnt, sensor_count.cnt) AS cnt
FROM (SELECT id, count(*) AS cnt FROM file_readings WHERE length(id) <= 32 GROUP BY id) AS counted
FULL JOIN sensor_count USING (id)

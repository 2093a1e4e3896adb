SELECT cnt, count(*) AS sensor_count
FROM (SELECT count(*) AS cnt FROM readings GROUP BY id)
GROUP BY cnt

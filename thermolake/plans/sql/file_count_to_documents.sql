SELECT id, count(*) AS cnt FROM file_readings GROUP BY id

WITH counted AS (
    SELECT seq, id, row_number() OVER (PARTITION BY id ORDER BY seq) AS cnt FROM file_readings
)
SELECT seq, true AS is_add, id, cnt FROM counted
UNION ALL
SELECT seq, false, id, cnt - 1 FROM counted WHERE cnt > 1

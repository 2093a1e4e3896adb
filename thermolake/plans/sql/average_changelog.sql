WITH means AS (
    SELECT seq, id, avg(temperature) OVER (PARTITION BY id ORDER BY seq) AS temp_avg FROM readings
)
SELECT seq, true AS is_add, id, temp_avg FROM means
UNION ALL
SELECT seq, false, id, lag(temp_avg) OVER (PARTITION BY id ORDER BY seq) AS previous
FROM means
QUALIFY previous IS NOT NULL

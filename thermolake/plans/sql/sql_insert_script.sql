SELECT 'file_output' AS target, id, temperature, NULL::BIGINT AS cnt, NULL::INT AS temp_rank
FROM file_readings
UNION ALL
SELECT 'count_output', id, NULL, count(*), NULL FROM file_readings WHERE length(id) <= 32 GROUP BY id
UNION ALL
SELECT 'top_output', id, unnest([ranked[1], coalesce(ranked[2], 0)]), NULL, unnest([1, 2])
FROM (SELECT id, list(temperature ORDER BY temperature DESC) AS ranked FROM file_readings GROUP BY id)

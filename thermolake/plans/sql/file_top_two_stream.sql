SELECT id, unnest([1, 2]) AS temp_rank, unnest([ranked[1], coalesce(ranked[2], 0)]) AS temperature
FROM (SELECT id, list(temperature ORDER BY temperature DESC) AS ranked FROM file_readings GROUP BY id)

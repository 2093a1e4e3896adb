WITH ranks AS (
    SELECT seq, id, unnest([1, 2]) AS temp_rank,
           unnest([leaders[1], coalesce(leaders[2], 0)]) AS temperature
    FROM (
        SELECT seq, id, max(temperature, 2) OVER (PARTITION BY id ORDER BY seq) AS leaders
        FROM readings
    )
), changes AS (
    SELECT *, lag(temperature) OVER (PARTITION BY id, temp_rank ORDER BY seq) AS previous
    FROM ranks
    QUALIFY previous IS DISTINCT FROM temperature
)
SELECT seq, temp_rank, true AS is_add, id, temperature FROM changes
UNION ALL
SELECT seq, temp_rank, false, id, previous FROM changes WHERE previous IS NOT NULL

SELECT id, make_timestamp(changed_us) AS changed_at, is_online
FROM (
    SELECT id,
           unnest([true, false]) AS is_online,
           unnest([heard_us, heard_us + 60000000]) AS changed_us,
           unnest([gap_before, gap_after]) AS gap
    FROM (
        SELECT id, heard_us,
               heard_us - lag(heard_us) OVER heard AS gap_before,
               coalesce(lead(heard_us) OVER heard, max(heard_us) OVER ()) - heard_us AS gap_after
        FROM (
            SELECT seq, id, max(epoch_us(arrived_at)) OVER (ORDER BY seq) AS heard_us
            FROM sensor_readings
            WHERE id IS NOT NULL
        )
        WINDOW heard AS (PARTITION BY id ORDER BY seq)
    )
)
WHERE gap IS NULL OR gap > 60000000

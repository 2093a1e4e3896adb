SELECT id, second AS grid_epoch_s,
       if(second = epoch_s, here, here + (there - here) * (second - epoch_s) / gap) AS temperature,
       second = epoch_s AS is_measured
FROM (
    SELECT *, unnest(range(epoch_s, epoch_s + if(gap <= 60, gap, 1))) AS second
    FROM (
        SELECT id, epoch_s, arg_max(temperature, seq) AS here, lead(here) OVER points AS there,
               lead(epoch_s) OVER points - epoch_s AS gap
        FROM readings
        GROUP BY id, epoch_s
        WINDOW points AS (PARTITION BY id ORDER BY epoch_s)
    )
)
WHERE second % 10 = 0

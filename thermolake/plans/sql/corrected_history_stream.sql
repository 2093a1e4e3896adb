SELECT seq, id, epoch_s, temperature, row_number() OVER opened AS version_no,
       coalesce(lead(place) OVER opened - 1, sent) - place AS resend_count,
       lead(seq) OVER opened AS replaced_by_seq
FROM (
    SELECT *, row_number() OVER received AS place, count(*) OVER (PARTITION BY id, epoch_s) AS sent
    FROM readings
    WINDOW received AS (PARTITION BY id, epoch_s ORDER BY seq)
    QUALIFY temperature IS DISTINCT FROM lag(temperature) OVER received
)
WINDOW opened AS (PARTITION BY id, epoch_s ORDER BY seq)

SELECT delay_s,
       count(seq) FILTER (newest_s IS NULL OR window_start + 15 > newest_s - delay_s)
           AS on_time_count,
       count(seq) FILTER (newest_s - delay_s - window_start - 15 BETWEEN 0 AND 59) AS accepted_count,
       count(seq) FILTER (window_start + 15 + 60 <= newest_s - delay_s) AS dropped_count
FROM (
    SELECT *, unnest([0, 1, 2, 3, 60]) AS delay_s
    FROM (SELECT * FROM timed_readings UNION ALL BY NAME SELECT NULL AS seq)
)
GROUP BY delay_s

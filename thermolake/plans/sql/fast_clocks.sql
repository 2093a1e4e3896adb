SELECT id, count(*) AS push_count, max(lead_s) AS max_lead_s,
       CAST(coalesce(sum(dropped), 0) AS BIGINT) AS dropped_count
FROM (
    SELECT id, epoch_s, epoch_s - CAST(floor(epoch(arrived_at)) AS BIGINT) AS lead_s
    FROM timed_readings
    WHERE lead_s > 0 AND (newest_s IS NULL OR epoch_s > newest_s)
)
LEFT JOIN (
    SELECT newest_s AS epoch_s, count(*) AS dropped
    FROM timed_readings
    WHERE lateness = 'late_dropped'
    GROUP BY newest_s
) USING (epoch_s)
GROUP BY id

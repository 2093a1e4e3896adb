SELECT feed, seq, arrived_at, file_name, line_no, status,
       CASE WHEN status = 'ok' THEN fields[1] END AS id,
       CASE WHEN status = 'ok' THEN TRY_CAST(fields[2] AS BIGINT) END AS epoch_s,
       CASE WHEN status = 'ok' THEN TRY_CAST(number AS DOUBLE) END AS temperature
FROM (
    SELECT *,
           regexp_replace(fields[3], '^[[:space:]]+|[[:space:]]+$', '', 'g') AS number,
           CASE WHEN fields IS NULL THEN 'no_payload'
                WHEN len(fields) < 3 THEN 'too_few_fields'
                WHEN NOT regexp_full_match(fields[2], '[+-]?[0-9]{1,10}') THEN 'bad_timestamp'
                WHEN regexp_full_match(number, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(TRY_CAST(number AS DOUBLE)) THEN 'ok'
                ELSE 'bad_temperature' END AS status
    FROM (
        SELECT 'file' AS feed, seq, file_name, line_no, string_split(line, chr(9)) AS fields
        FROM sensor_lines
        UNION ALL BY NAME
        SELECT DISTINCT 'topic' AS feed, seq, arrived_at, string_split(payload, ',') AS fields
        FROM sensor_messages
        UNION ALL BY NAME
        SELECT DISTINCT 'tabbed topic' AS feed, seq, string_split(payload, chr(9)) AS fields
        FROM sensor_messages
    )
)

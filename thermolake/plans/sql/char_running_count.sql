SELECT *, row_number() OVER (PARTITION BY token ORDER BY seq, char_no) AS cnt
FROM (
    SELECT seq, CAST(generate_subscripts(tokens, 1) AS INTEGER) AS char_no, unnest(tokens) AS token
    FROM (SELECT seq, regexp_extract_all(line, '(?s).') AS tokens FROM text_lines)
)

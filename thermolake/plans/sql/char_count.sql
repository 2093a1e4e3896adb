SELECT token, count(*) AS cnt
FROM (SELECT unnest(if(line = '', [''], regexp_extract_all(line, '(?s).'))) AS token FROM text_lines)
GROUP BY token

SELECT *, CAST(length(word) + len(regexp_extract_all(word, '[\x{10000}-\x{10FFFF}]')) AS INTEGER)
              AS word_length
FROM (
    SELECT seq, id, ts, unnest(string_split(rtrim(id, '_'), '_')) AS word
    FROM file_readings
    WHERE NOT regexp_full_match(id, '_+')
)

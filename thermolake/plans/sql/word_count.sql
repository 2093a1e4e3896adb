SELECT word, count(*) AS cnt
FROM (SELECT unnest(regexp_extract_all(text, '[^[:space:]]+')) AS word FROM documents)
GROUP BY word

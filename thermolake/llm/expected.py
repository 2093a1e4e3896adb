"""DuckDB reference queries that give tests the expected results of plans expressible in SQL."""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL
    SELECT DISTINCT 'item', item_id, text FROM benchmark
),
worded AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM worded WHERE kind = 'item' AND words != []
),
windows AS (
    SELECT kind, id, width, unnest(list_transform(
        range(len(words) - width + 1),
        lambda i: {'start': i, 'passage': array_to_string(words[i + 1:i + width], ' ')}
    ), recursive := true)
    FROM worded, widths
    WHERE kind = 'document' OR width = least(len(words), 10)
),
hits AS (
    SELECT d.id AS doc_id, i.id AS item_id, d.start, d.width, d.start - i.start AS diagonal
    FROM windows d JOIN windows i USING (passage)
    WHERE d.kind = 'document' AND i.kind = 'item'
),
covered AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit,
        list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (SELECT doc_id, item_id, unnest(range(start, start + width)) AS word FROM hits)
    GROUP BY doc_id
),
passages AS (
    SELECT doc_id, max(start + width) - min(start) AS length
    FROM (
        SELECT *, start - rank() OVER (PARTITION BY doc_id, item_id, diagonal ORDER BY start) AS run
        FROM hits
    )
    GROUP BY doc_id, item_id, diagonal, run
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    covered.doc_id IS NOT NULL AS contaminated,
    (SELECT coalesce(max(length), 0) FROM passages WHERE doc_id = id) AS longest_match
FROM worded LEFT JOIN covered ON covered.doc_id = id
WHERE kind = 'document'
"""

# A null verdict means that no rule matched and the decision is deferred to the link graph.
URL_RULE_VERDICTS_SQL = """
WITH rules(verdict, domain, prefix) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
        ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
),
located AS (
    SELECT page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule, verdict
FROM located
LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1
"""

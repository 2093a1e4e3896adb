WITH encoded AS (
    SELECT seq, id, ts,
           list_transform(regexp_extract_all(id, '(?s).'), lambda c: unicode(c)) AS code_points,
           flatten(list_transform(code_points, lambda p: if(
               p < 65536, [p], [55296 + (p - 65536) // 1024, 56320 + (p - 65536) % 1024]))) AS units,
           list_reduce(list_prepend(0, CAST(units AS BIGINT[])),
                       lambda h, u: (31 * h + u) % 4294967296) AS code
    FROM file_readings
)
SELECT seq, id, ts,
       CAST((code * 666 - 1000 + 2147483648) % 4294967296 - 2147483648 AS INTEGER) AS id_hash,
       id || '大力出奇迹！' AS id_tagged
FROM encoded

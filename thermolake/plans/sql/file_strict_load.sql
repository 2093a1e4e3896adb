SELECT file_name,
       count(*) AS line_count,
       count(*) FILTER (status <> 'ok') AS bad_count,
       min(line_no) FILTER (status <> 'ok') AS first_bad_line,
       bad_count = 0 AS loaded,
       if(loaded, line_count, 0) AS stored_count
FROM checked_records
WHERE feed = 'file'
GROUP BY file_name

SELECT word, count(DISTINCT id) AS sensor_count, count(*) AS reading_count,
       avg(temperature) AS temp_avg, max(temperature) AS max_temperature
FROM (SELECT *, unnest(list_distinct(string_split(id, '_'))) AS word FROM readings)
WHERE word <> ''
GROUP BY word

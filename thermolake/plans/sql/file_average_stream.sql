SELECT id, avg(temperature) AS temp_avg FROM file_readings GROUP BY id

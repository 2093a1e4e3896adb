-- DuckDB prints the shortest digits too, but switches to an exponent at other magnitudes.
SELECT feed, seq, id, epoch_s,
       CASE WHEN temperature = 0 OR abs(temperature) >= 0.001 AND abs(temperature) < 1e7
            THEN CAST(temperature AS VARCHAR)
            ELSE if(temperature < 0, '-', '') || digits[1] || '.'
                 || coalesce(nullif(digits[2:], ''), '0') || 'E' || exponent END AS temperature_text
FROM (
    SELECT *,
           string_split(CAST(abs(temperature) AS VARCHAR), 'e') AS parts,
           replace(parts[1], '.', '') AS all_digits,
           trim(all_digits, '0') AS digits,
           coalesce(CAST(parts[2] AS INTEGER), 0) + len(split_part(parts[1], '.', 1)) - 1
               - (len(all_digits) - len(ltrim(all_digits, '0'))) AS exponent
    FROM checked_records
    WHERE status = 'ok'
)

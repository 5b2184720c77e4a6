SELECT reason,
    regexp_replace(trim(regexp_replace(raw_line, '[\s\v\x85\pZ]+', ' ', 'g'), ' '), '\d+', '#', 'g')
        AS template,
    count(*) AS line_count, count(DISTINCT file_id) AS file_count, min(raw_line) AS example_line
FROM $log_rejects
WHERE reason <> 'blank'
GROUP BY ALL

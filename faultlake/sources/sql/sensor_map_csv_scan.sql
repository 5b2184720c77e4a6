WITH files AS (
    SELECT file_id,
        [line FOR line IN regexp_split_to_array(file_text, '\r?\n') IF trim(line, ' ') <> '']
            AS lines
    FROM landing_files
    WHERE file_name GLOB '*equipment_sensors*.csv' AND file_name NOT LIKE '.%'
), records AS (
    SELECT file_id,
        unnest(if(lines IS NULL OR lines[1] = 'sensor_id,equipment_id', [NULL], lines[2:])) AS line
    FROM files
), typed AS (
    SELECT file_id, line,
        [CASE WHEN regexp_full_match(field, '[+-]?\d+|"[+-]?\d+"')
              THEN try_cast(trim(field, '"') AS BIGINT) END
         FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"[^,]*|[^,]*)', 1)] AS ids
    FROM records
)
SELECT file_id, ids[1] AS equipment_id, ids[2] AS sensor_id,
    CASE WHEN line IS NULL THEN 'bad_file'
         WHEN ids[1] IS NULL OR ids[2] IS NULL THEN 'incomplete'
         ELSE 'ok' END AS status
FROM typed

WITH kinds (input_kind, pattern) AS (
    VALUES ('equipment', '*equipment*.json'),
           ('sensor_map', '*equipment_sensors*.csv'),
           ('log', '*equipment_failure_sensors*.txt')
), judged AS (
    SELECT folder, input_kind,
        CASE WHEN file_name GLOB pattern AND file_name NOT LIKE '.%' THEN file_id END AS found
    FROM landing_files, kinds
)
SELECT folder, input_kind, count(found) AS match_count,
    CASE count(found) WHEN 0 THEN 'missing' WHEN 1 THEN 'ok' ELSE 'ambiguous' END AS status,
    CASE WHEN count(found) = 1 THEN min(found) END AS file_id
FROM judged
GROUP BY folder, input_kind

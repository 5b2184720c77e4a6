WITH lists AS (SELECT * FROM $equipment_json_scan WHERE status <> 'bad_file'),
maps AS (SELECT * FROM $sensor_map_csv_scan WHERE status <> 'bad_file'),
required (input_kind, column_name) AS (
    VALUES ('equipment', 'equipment_id'), ('equipment', 'name'), ('equipment', 'group_name'),
           ('sensor_map', 'equipment_id'), ('sensor_map', 'sensor_id')
), cells (input_kind, column_name, file_id, missing) AS (
    SELECT 'equipment', 'equipment_id', file_id, equipment_id IS NULL FROM lists
    UNION ALL SELECT 'equipment', 'name', file_id, name IS NULL FROM lists
    UNION ALL SELECT 'equipment', 'group_name', file_id, group_name IS NULL FROM lists
    UNION ALL SELECT 'sensor_map', 'equipment_id', file_id, equipment_id IS NULL FROM maps
    UNION ALL SELECT 'sensor_map', 'sensor_id', file_id, sensor_id IS NULL FROM maps
)
SELECT input_kind, column_name, count(file_id) AS record_count,
    count(*) FILTER (missing) AS null_count, count(DISTINCT file_id) FILTER (missing) AS file_count
FROM required LEFT JOIN cells USING (input_kind, column_name)
GROUP BY ALL

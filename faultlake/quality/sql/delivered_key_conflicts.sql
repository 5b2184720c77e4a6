WITH records (input_kind, file_id, key_id, content) AS (
    SELECT 'equipment', file_id, equipment_id, [name, group_name]
    FROM $equipment_json_scan WHERE status = 'ok'
    UNION ALL
    SELECT 'sensor_map', file_id, sensor_id, [equipment_id::VARCHAR]
    FROM $sensor_map_csv_scan WHERE status = 'ok'
)
SELECT input_kind, file_id, key_id, count(*) AS record_count, count(DISTINCT content) AS variants
FROM records
GROUP BY ALL
HAVING count(*) > 1

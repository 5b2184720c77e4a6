WITH lists AS $delivered_equipment,
compared (column_name, key_id, stored_value, delivered_value, file_id, landed_at) AS (
    SELECT 'name', equipment_id, kept.name, lists.name, file_id, landed_at
    FROM lists JOIN bronze_equipment AS kept USING (equipment_id)
    UNION ALL
    SELECT 'group_name', equipment_id, kept.group_name, lists.group_name, file_id, landed_at
    FROM lists JOIN bronze_equipment AS kept USING (equipment_id)
    UNION ALL
    SELECT 'equipment_id', sensor_id, kept.equipment_id::VARCHAR, maps.equipment_id::VARCHAR,
        file_id, landed_at
    FROM $delivered_sensors AS maps JOIN bronze_sensors AS kept USING (sensor_id)
)
SELECT column_name, key_id, stored_value, delivered_value, count(DISTINCT file_id) AS file_count,
    min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM compared
WHERE stored_value <> delivered_value
GROUP BY ALL

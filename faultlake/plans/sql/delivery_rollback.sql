WITH remaining AS (
    SELECT id, type_msg, sensor_id, temperature, vibration, ts_utc
    FROM $log_parse JOIN $selected_files USING (file_id) ANTI JOIN bronze_readings USING (id)
    WHERE input_kind = 'log' AND type_msg IN ('ERROR', 'WARNING')
        AND date_trunc('month', landed_at) <> DATE '2025-02-01'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY type_msg, temperature, vibration) = 1
), known AS (
    SELECT sensor_id, count(id) AS failures
    FROM $sensor_map_load JOIN $equipment_load USING (equipment_id)
    LEFT JOIN (
        FROM (FROM bronze_readings UNION ALL BY NAME FROM remaining) WHERE type_msg = 'ERROR'
    ) USING (sensor_id)
    GROUP BY sensor_id
)
SELECT id, loaded.sensor_id, if(remaining.id IS NULL, 'removed', 'replaced') AS change_type,
    loaded.type_msg AS old_type_msg, remaining.type_msg, remaining.temperature, remaining.vibration,
    failures IS NOT NULL AND loaded.type_msg = 'ERROR'
        AND remaining.type_msg IS DISTINCT FROM 'ERROR' AS left_silver,
    coalesce(failures, 0) AS sensor_failures
FROM $failure_log_load AS loaded
LEFT JOIN remaining USING (id)
LEFT JOIN known ON known.sensor_id = loaded.sensor_id
WHERE (loaded.type_msg, loaded.temperature, loaded.vibration)
    IS DISTINCT FROM (remaining.type_msg, remaining.temperature, remaining.vibration)

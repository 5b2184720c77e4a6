SELECT id, type_msg, sensor_id, temperature, vibration, ts_utc
FROM $log_parse JOIN $selected_files USING (file_id) ANTI JOIN bronze_readings USING (id)
WHERE input_kind = 'log' AND type_msg IN ('ERROR', 'WARNING')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY type_msg, temperature, vibration) = 1

-- Silver once all deliveries are loaded.
SELECT id, equipment_id, sensor_id, name, group_name, type_msg, temperature, vibration, ts_utc
FROM $loaded_errors
JOIN $sensor_map_load USING (sensor_id)
JOIN $equipment_load USING (equipment_id)

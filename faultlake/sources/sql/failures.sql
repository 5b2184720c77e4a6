SELECT id, equipment_id, sensor_id, name, group_name, type_msg, temperature, vibration, ts_utc
FROM bronze_readings
JOIN bronze_sensors USING (sensor_id)
JOIN bronze_equipment USING (equipment_id)
WHERE type_msg = 'ERROR'

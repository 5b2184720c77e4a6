SELECT id, sensor_id, equipment_id, ts_utc,
    if(equipment_id IS NULL, 'unknown_sensor', 'unknown_equipment') AS reason
FROM bronze_readings
LEFT JOIN bronze_sensors USING (sensor_id)
ANTI JOIN bronze_equipment USING (equipment_id)
WHERE type_msg = 'ERROR'

SELECT sensor_id, equipment_id, false AS inserted FROM bronze_sensors
UNION ALL
SELECT sensor_id, equipment_id, true
FROM $delivered_sensors ANTI JOIN bronze_sensors USING (sensor_id)
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY landed_at, file_id, equipment_id) = 1

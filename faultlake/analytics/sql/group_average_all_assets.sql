SELECT group_name,
    count(DISTINCT equipment_id) AS assets,
    count(DISTINCT equipment_id) FILTER (id IS NOT NULL) AS failing_assets,
    count(DISTINCT sensor_id) AS sensors,
    count(id) AS failures,
    failures / assets AS avg_per_asset,
    failures / nullif(failing_assets, 0) AS avg_per_failing_asset,
    failures / nullif(sensors, 0) AS avg_per_sensor
FROM bronze_equipment
LEFT JOIN bronze_sensors USING (equipment_id)
LEFT JOIN (FROM bronze_readings WHERE type_msg = 'ERROR') USING (sensor_id)
GROUP BY group_name

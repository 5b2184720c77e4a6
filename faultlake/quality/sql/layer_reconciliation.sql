SELECT ts_utc::DATE AS reading_date, count(*) AS bronze_rows,
    count(*) FILTER (type_msg <> 'ERROR') AS non_errors,
    count(*) FILTER (type_msg = 'ERROR' AND equipment_id IS NULL) AS unknown_sensor,
    count(equipment_id) FILTER (type_msg = 'ERROR' AND name IS NULL) AS unknown_equipment,
    count(name) FILTER (type_msg = 'ERROR') AS silver_rows
FROM bronze_readings
LEFT JOIN bronze_sensors USING (sensor_id)
LEFT JOIN bronze_equipment USING (equipment_id)
GROUP BY ALL

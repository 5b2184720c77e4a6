SELECT sensor_id, equipment_id, if(count(id) = 0, 'never', 'quiet') AS status,
    count(id) AS reading_count, max(ts_utc) AS last_seen
FROM bronze_sensors
LEFT JOIN (FROM bronze_readings WHERE ts_utc < DATE '2025-01-01') USING (sensor_id)
GROUP BY sensor_id, equipment_id
HAVING count(*) FILTER (ts_utc >= DATE '2024-10-03') = 0

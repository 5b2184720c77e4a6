-- Holds when the lines of an id arrive in one batch; otherwise the first batch's line wins.
SELECT id, type_msg, sensor_id, temperature, vibration, ts_utc
FROM $log_parse ANTI JOIN bronze_readings USING (id)
WHERE type_msg IN ('ERROR', 'WARNING')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY type_msg, temperature, vibration) = 1

SELECT file_id, id, type_msg, sensor_id, temperature, vibration, ts_utc
FROM $judged_lines
WHERE reason IS NULL

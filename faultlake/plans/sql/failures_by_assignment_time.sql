SELECT id, errors.sensor_id, ts_utc, equipment_id, version_no
FROM $loaded_errors AS errors
LEFT JOIN $sensor_assignment_history AS history
    ON history.sensor_id = errors.sensor_id
    AND coalesce(valid_from <= ts_utc, true) AND coalesce(valid_to > ts_utc, true)

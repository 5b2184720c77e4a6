SELECT sensor_id, ts_utc AS last_ts, type_msg AS last_type_msg, temperature AS last_temperature,
    vibration AS last_vibration, count(*) OVER sensor AS messages,
    count(*) FILTER (type_msg = 'ERROR') OVER sensor AS errors,
    max(ts_utc) FILTER (type_msg = 'ERROR') OVER sensor AS last_error_at
FROM bronze_readings
WINDOW sensor AS (PARTITION BY sensor_id)
QUALIFY row_number() OVER (sensor ORDER BY ts_utc DESC, id DESC) = 1

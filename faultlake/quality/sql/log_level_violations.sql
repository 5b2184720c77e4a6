SELECT type_msg, count(*) AS line_count, count(DISTINCT sensor_id) AS sensor_count,
    count(DISTINCT file_id) AS file_count, min(ts_utc) AS first_ts, max(ts_utc) AS last_ts
FROM $log_parse
WHERE type_msg NOT IN ('ERROR', 'WARNING')
GROUP BY type_msg

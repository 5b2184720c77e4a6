SELECT id, sensor_id, ts_utc, count(*) AS line_count, count(DISTINCT file_id) AS file_count,
    count(DISTINCT (type_msg, temperature, vibration)) AS variants,
    count(DISTINCT type_msg) > 1 AS level_conflict
FROM $log_parse
WHERE type_msg IN ('ERROR', 'WARNING')
GROUP BY ALL
HAVING count(*) > 1

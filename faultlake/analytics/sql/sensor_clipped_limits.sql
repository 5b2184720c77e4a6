WITH RECURSIVE clipped (sensor_id, offered, pass, value) AS (
    SELECT sensor_id, count(*) OVER (PARTITION BY sensor_id), 0, vibration::DOUBLE
    FROM bronze_readings
    WHERE isfinite(vibration)
    UNION ALL
    SELECT sensor_id, offered, pass + 1, value
    FROM clipped
    WHERE pass < 10
    WINDOW sensor AS (PARTITION BY sensor_id)
    QUALIFY min(value) OVER sensor = max(value) OVER sensor
        OR abs(value - avg(value) OVER sensor) <= 3 * stddev_samp(value) OVER sensor
)
SELECT sensor_id, count(*) AS kept, offered - count(*) AS discarded, avg(value) AS avg_vibration,
    avg(value) + 3 * stddev_samp(value) AS upper_limit
FROM clipped
WHERE pass = 10 AND offered >= 10
GROUP BY sensor_id, offered

WITH counted AS (
    SELECT sensor_id, type_msg, count(*) AS reading_count,
        count(*) FILTER (isfinite(temperature) AND isfinite(vibration)) AS finite_count
    FROM bronze_readings
    GROUP BY ALL
), described AS (
    SELECT sensor_id, type_msg,
        min(temperature) AS min_temperature, max(temperature) AS max_temperature,
        avg(temperature) AS avg_temperature, stddev_samp(temperature) AS sd_temperature,
        min(vibration) AS min_vibration, max(vibration) AS max_vibration,
        avg(vibration) AS avg_vibration, stddev_samp(vibration) AS sd_vibration
    FROM bronze_readings
    WHERE isfinite(temperature) AND isfinite(vibration)
    GROUP BY ALL
)
SELECT * FROM counted LEFT JOIN described USING (sensor_id, type_msg)

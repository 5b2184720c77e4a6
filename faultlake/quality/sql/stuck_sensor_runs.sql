WITH islands AS (
    SELECT *,
        row_number() OVER (PARTITION BY sensor_id ORDER BY ts_utc, id)
        - row_number() OVER (PARTITION BY sensor_id, temperature, vibration ORDER BY ts_utc, id)
            AS island
    FROM bronze_readings
    WHERE isfinite(temperature) AND isfinite(vibration)
)
SELECT sensor_id, first(id ORDER BY ts_utc, id) AS first_id, min(ts_utc) AS started_at,
    max(ts_utc) AS ended_at, count(*) AS reading_count, temperature, vibration
FROM islands
GROUP BY sensor_id, temperature, vibration, island
HAVING count(*) >= 5

WITH given AS (
    SELECT * FROM bronze_readings JOIN bronze_sensors USING (sensor_id) WHERE type_msg = 'WARNING'
)
SELECT episodes.equipment_id, started_at, count(id) AS warnings,
    count(DISTINCT sensor_id) AS warning_sensors,
    avg(temperature) FILTER (isfinite(temperature)) AS avg_temperature,
    max(vibration) FILTER (isfinite(vibration)) AS max_vibration
FROM $failure_episodes AS episodes
LEFT JOIN given
    ON given.equipment_id = episodes.equipment_id
    AND ts_utc >= started_at - INTERVAL 24 HOUR AND ts_utc < started_at
GROUP BY ALL

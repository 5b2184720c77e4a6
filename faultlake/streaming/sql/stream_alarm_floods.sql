WITH placed AS (
    SELECT equipment_id, sensor_id, type_msg,
        time_bucket(INTERVAL 5 MINUTE, ts_utc) - to_minutes(unnest([0, 5])) AS period_start
    FROM bronze_readings
    JOIN bronze_sensors USING (sensor_id)
    JOIN bronze_equipment USING (equipment_id)
)
SELECT equipment_id, period_start, count(*) AS messages,
    count(*) FILTER (type_msg = 'ERROR') AS errors, count(DISTINCT sensor_id) AS sensors
FROM placed
GROUP BY ALL
HAVING count(*) > 10

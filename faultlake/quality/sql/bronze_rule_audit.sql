WITH counted AS (
    SELECT 'bronze.equipment' AS table_name,
        count(*) - count(COLUMNS('.+')) AS "null_\0",
        count(*) - count(DISTINCT row(equipment_id)) AS repeated_key
    FROM bronze_equipment
    UNION ALL BY NAME
    SELECT 'bronze.equipment_sensors' AS table_name,
        count(*) - count(COLUMNS('.+')) AS "null_\0",
        count(*) - count(DISTINCT row(sensor_id)) AS repeated_key,
        (SELECT count(*) FROM bronze_sensors ANTI JOIN bronze_equipment USING (equipment_id))
            AS unknown_equipment
    FROM bronze_sensors
    UNION ALL BY NAME
    SELECT 'bronze.equipment_failure_sensors' AS table_name,
        count(*) - count(COLUMNS('.+')) AS "null_\0",
        count(*) - count(DISTINCT row(id)) AS repeated_key,
        count(*) FILTER (type_msg NOT IN ('ERROR', 'WARNING')) AS unknown_type_msg,
        (SELECT count(*) FROM bronze_readings ANTI JOIN bronze_sensors USING (sensor_id))
            AS unknown_sensor
    FROM bronze_readings
)
SELECT * FROM counted UNPIVOT (violations FOR rule IN (COLUMNS(* EXCLUDE table_name)))

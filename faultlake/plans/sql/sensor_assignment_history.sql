WITH sightings AS (
    SELECT sensor_id, min(equipment_id) AS equipment_id, landed_at AS valid_from
    FROM $delivered_sensors
    GROUP BY ALL
    UNION ALL
    SELECT sensor_id, equipment_id, NULL FROM bronze_sensors
), moves AS (
    SELECT * FROM sightings
    QUALIFY equipment_id IS DISTINCT FROM
        lag(equipment_id) OVER (PARTITION BY sensor_id ORDER BY valid_from NULLS FIRST)
)
SELECT sensor_id, (row_number() OVER in_order)::INT AS version_no, equipment_id, valid_from,
    lead(valid_from) OVER in_order AS valid_to
FROM moves
WINDOW in_order AS (PARTITION BY sensor_id ORDER BY valid_from NULLS FIRST)

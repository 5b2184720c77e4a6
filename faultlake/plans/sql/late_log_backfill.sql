WITH silver AS (
    SELECT ts_utc, false AS late FROM $failures
    UNION ALL
    SELECT ts_utc, true
    FROM $failure_log_load
    JOIN bronze_sensors USING (sensor_id)
    JOIN bronze_equipment USING (equipment_id)
    WHERE type_msg = 'ERROR' AND ts_utc < DATE '2025-01-01'
)
SELECT date_trunc('month', ts_utc)::DATE AS month_start,
    count(*) FILTER (NOT late) AS rows_before, count(*) FILTER (late) AS rows_added,
    count(*) AS rows_after
FROM silver
GROUP BY ALL

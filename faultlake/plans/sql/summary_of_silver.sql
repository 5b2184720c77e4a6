-- The gold rows of a relation named silver.
WITH counts AS (
    SELECT equipment_id, name, group_name, sensor_id, count(*) AS sensor_failures
    FROM silver
    GROUP BY ALL
)
SELECT equipment_id, name, group_name,
    (sum(sensor_failures) OVER (PARTITION BY equipment_id))::BIGINT AS total_failures,
    sum(sensor_failures) OVER (PARTITION BY group_name)
        / count(DISTINCT equipment_id) OVER (PARTITION BY group_name) AS avg_failures_per_asset,
    sensor_id, sensor_failures,
    rank() OVER (PARTITION BY equipment_id ORDER BY sensor_failures DESC)
        AS sensor_rank_by_equipment,
    rank() OVER (PARTITION BY group_name ORDER BY sensor_failures DESC)
        AS sensor_rank_by_equipment_group
FROM counts

WITH placements AS (
    SELECT sensor_id, equipment_id, name, group_name
    FROM $sensor_map_load JOIN $equipment_load USING (equipment_id)
)
SELECT id, sensor_id, ts_utc, name IS NOT NULL AS released,
    placements.equipment_id, name, group_name
FROM $orphan_failures LEFT JOIN placements USING (sensor_id)

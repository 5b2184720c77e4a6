WITH RECURSIVE cells AS (
    SELECT DISTINCT group_name, equipment_id, time_bucket(INTERVAL 10 MINUTE, ts_utc) AS slot
    FROM $failures
), ties AS (
    SELECT a.equipment_id AS one, b.equipment_id AS other
    FROM cells AS a JOIN cells AS b USING (group_name, slot)
    GROUP BY ALL
    HAVING count(*) >= 3
), connected (equipment_id, mate) AS (
    SELECT equipment_id, equipment_id FROM bronze_equipment
    UNION
    SELECT equipment_id, other FROM connected JOIN ties ON one = mate
)
SELECT equipment_id, group_name, min(mate) AS cluster_id, count(*) AS cluster_size
FROM bronze_equipment JOIN connected USING (equipment_id)
GROUP BY ALL

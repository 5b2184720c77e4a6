WITH RECURSIVE links AS (
    SELECT *, count(*) OVER (PARTITION BY group_name) AS longest_path
    FROM $failure_propagation_links
), walks (group_name, origin_id, equipment_id, hops) AS (
    SELECT group_name, equipment_id, equipment_id, 0 FROM $worst_equipment_per_group
    UNION
    SELECT walks.group_name, origin_id, to_equipment_id, hops + 1
    FROM walks JOIN links ON from_equipment_id = equipment_id
    WHERE hops < longest_path
)
SELECT group_name, origin_id, equipment_id, min(hops) AS hops FROM walks GROUP BY ALL

WITH RECURSIVE cells AS (
    SELECT DISTINCT equipment_id, sensor_id, date_trunc('hour', ts_utc) AS basket FROM $failures
), subsets (equipment_id, basket, members) AS (
    SELECT equipment_id, basket, [sensor_id] FROM cells
    UNION ALL
    SELECT equipment_id, basket, list_append(members, sensor_id)
    FROM subsets JOIN cells USING (equipment_id, basket)
    WHERE len(members) < 4 AND sensor_id > members[-1]
), totals AS (
    SELECT equipment_id, count(DISTINCT basket) AS filled FROM cells GROUP BY equipment_id
)
SELECT equipment_id, array_to_string(members, ',') AS sensor_ids, len(members)::INT AS set_size,
    count(*) AS baskets, count(*) / filled AS support
FROM subsets JOIN totals USING (equipment_id)
WHERE len(members) > 1
GROUP BY equipment_id, members, filled
HAVING count(*) >= 3

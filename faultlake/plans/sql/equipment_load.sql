SELECT equipment_id, name, group_name, false AS inserted FROM bronze_equipment
UNION ALL
SELECT equipment_id, name, group_name, true
FROM $delivered_equipment ANTI JOIN bronze_equipment USING (equipment_id)
QUALIFY row_number() OVER (
    PARTITION BY equipment_id ORDER BY landed_at, file_id, name, group_name) = 1

WITH latest AS (
    SELECT * FROM $delivered_equipment
    QUALIFY row_number() OVER (
        PARTITION BY equipment_id ORDER BY landed_at DESC, file_id DESC, name, group_name) = 1
)
SELECT equipment_id,
    coalesce(latest.name, kept.name) AS name,
    coalesce(latest.group_name, kept.group_name) AS group_name,
    CASE WHEN kept.name IS NULL THEN 'inserted'
         WHEN latest.name <> kept.name OR latest.group_name <> kept.group_name THEN 'updated'
         ELSE 'unchanged' END AS change_type
FROM bronze_equipment AS kept FULL JOIN latest USING (equipment_id)

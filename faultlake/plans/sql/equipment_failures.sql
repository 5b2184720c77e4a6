SELECT equipment_id, name, group_name, count(*) AS total_failures FROM $failures GROUP BY ALL

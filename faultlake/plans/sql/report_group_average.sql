SELECT equipment_id, name, group_name,
    avg(total_failures) OVER (PARTITION BY group_name) AS avg_failures_per_asset
FROM $equipment_failures
ORDER BY avg_failures_per_asset

SELECT * EXCLUDE (total_failures, avg_failures_per_asset)
FROM $gold_failures_summary
ORDER BY equipment_id, sensor_rank_by_equipment

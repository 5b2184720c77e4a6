SELECT equipment_id, name, total_failures FROM $gold_failures_summary ORDER BY total_failures DESC

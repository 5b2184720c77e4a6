SELECT group_name, name, total_failures FROM $worst_equipment_per_group ORDER BY total_failures DESC

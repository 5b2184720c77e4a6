SELECT equipment_id, name, total_failures FROM $equipment_failures ORDER BY total_failures DESC

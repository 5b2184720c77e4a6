SELECT * FROM $equipment_failures
QUALIFY row_number() OVER (
    PARTITION BY group_name ORDER BY total_failures DESC, name, equipment_id) = 1

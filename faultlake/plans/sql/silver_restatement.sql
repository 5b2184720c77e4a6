SELECT id, equipment_id, silver.name AS old_name, merged.name,
    silver.group_name AS old_group_name, merged.group_name
FROM $failures AS silver JOIN $equipment_upsert AS merged USING (equipment_id)
WHERE change_type = 'updated'

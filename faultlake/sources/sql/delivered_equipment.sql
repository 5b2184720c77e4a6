SELECT * FROM $equipment_json_scan JOIN $selected_files USING (file_id) WHERE status = 'ok'

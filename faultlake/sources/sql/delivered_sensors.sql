SELECT * FROM $sensor_map_csv_scan JOIN $selected_files USING (file_id) WHERE status = 'ok'

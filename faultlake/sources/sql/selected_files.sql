SELECT file_id, input_kind, files.folder, landed_at
FROM $input_file_lookup JOIN landing_files AS files USING (file_id)

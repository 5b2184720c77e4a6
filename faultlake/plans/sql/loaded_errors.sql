-- The errors in bronze once the delivered logs are loaded.
SELECT *
FROM (FROM bronze_readings UNION ALL BY NAME FROM $failure_log_load)
WHERE type_msg = 'ERROR'

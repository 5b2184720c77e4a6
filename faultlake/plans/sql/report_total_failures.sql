SELECT count(*) AS total_failures FROM $failures

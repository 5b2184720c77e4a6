WITH silver AS $loaded_failures
SELECT * FROM $summary_of_silver

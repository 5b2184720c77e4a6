WITH silver AS $failures
SELECT * FROM $summary_of_silver

WITH silver AS $failures
SELECT * EXCLUDE (group_name) FROM $episodes_of_silver

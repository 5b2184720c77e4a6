SELECT * FROM $report_sensor_ranking
WHERE regexp_matches(name, 'pump|compressor', 'i')
  AND regexp_matches(group_name, '^(util|gas|water)', 'i')
  AND regexp_matches(sensor_id::VARCHAR, '[1-7]$')

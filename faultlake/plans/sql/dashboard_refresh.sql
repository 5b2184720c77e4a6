WITH silver AS $failures
SELECT 'report_total_failures' AS report, 1::BIGINT AS row_count
UNION ALL SELECT 'report_equipment_totals', count(DISTINCT sensor_id) FROM silver
UNION ALL SELECT 'report_top_equipment_per_group', count(DISTINCT group_name) FROM silver
UNION ALL SELECT 'report_group_average', count(DISTINCT equipment_id) FROM silver
UNION ALL SELECT 'report_sensor_ranking', count(DISTINCT sensor_id) FROM silver

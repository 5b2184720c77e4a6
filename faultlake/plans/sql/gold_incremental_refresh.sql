WITH earlier AS (
    WITH silver AS (SELECT * FROM $failures WHERE ts_utc < DATE '2024-12-25')
    SELECT * FROM $summary_of_silver
)
SELECT later.*,
    later.sensor_failures - coalesce(earlier.sensor_failures, 0) AS new_failures,
    earlier.sensor_rank_by_equipment_group AS previous_group_rank,
    CASE WHEN earlier.sensor_id IS NULL THEN 'inserted'
         WHEN earlier = later THEN 'unchanged'
         ELSE 'updated' END AS change_type
FROM $gold_failures_summary AS later LEFT JOIN earlier ON earlier.sensor_id = later.sensor_id

SELECT ['month', 'equipment', 'group', 'fleet']
        [1 + bit_count(grouping(group_name, equipment_id, month_start))] AS grain,
    group_name, equipment_id, month_start, count(*) AS failures,
    count(DISTINCT sensor_id) AS failing_sensors,
    min(ts_utc) AS first_failure_at, max(ts_utc) AS last_failure_at
FROM (SELECT *, date_trunc('month', ts_utc)::DATE AS month_start FROM $failures)
GROUP BY ROLLUP (group_name, equipment_id, month_start)
HAVING count(*) > 0

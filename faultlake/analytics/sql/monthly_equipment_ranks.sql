WITH monthly AS (
    SELECT equipment_id, date_trunc('month', ts_utc)::DATE AS month_start, group_name,
        count(*) AS failures
    FROM $failures
    GROUP BY ALL
), ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY group_name, month_start ORDER BY failures DESC) AS group_rank
    FROM monthly
)
SELECT later.*, coalesce(earlier.failures, 0) AS previous_failures,
    earlier.group_rank AS previous_rank
FROM ranked AS later
LEFT JOIN ranked AS earlier
    ON earlier.equipment_id = later.equipment_id
    AND earlier.month_start + INTERVAL 1 MONTH = later.month_start

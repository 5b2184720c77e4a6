WITH silver AS $plausible_failures,
months AS (
    SELECT unnest(range(date_trunc('month', min(ts_utc)), TIMESTAMP '2025-01-01', INTERVAL 1 MONTH))
        AS opens
    FROM bronze_readings
    WHERE ts_utc >= DATE '2000-01-01'
), calendar AS (
    SELECT equipment_id, group_name, opens, opens + INTERVAL 1 MONTH AS closes
    FROM bronze_equipment, months
)
SELECT calendar.equipment_id, calendar.group_name, opens::DATE AS month_start,
    count(started_at) AS episodes,
    coalesce(
        sum(epoch_us(least(ended_at, closes)) - epoch_us(greatest(started_at, opens)))
            FILTER (started_at IS NOT NULL),
        0
    ) / 60e6 AS down_minutes,
    1 - down_minutes / date_diff('minute', opens, closes) AS availability
FROM calendar
LEFT JOIN $episodes_of_silver AS episodes
    ON episodes.equipment_id = calendar.equipment_id AND started_at < closes AND ended_at >= opens
GROUP BY calendar.equipment_id, calendar.group_name, opens, closes

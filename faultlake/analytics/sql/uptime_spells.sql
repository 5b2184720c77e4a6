WITH silver AS $plausible_failures
SELECT *, lead(started_at) OVER in_order IS NOT NULL AS is_completed,
    (epoch_us(coalesce(lead(started_at) OVER in_order, TIMESTAMP '2025-01-01'))
        - epoch_us(ended_at)) / 3600e6 AS spell_hours
FROM $episodes_of_silver
WINDOW in_order AS (PARTITION BY equipment_id ORDER BY started_at)

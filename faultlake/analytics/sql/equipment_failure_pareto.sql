SELECT *, row_number() OVER worst_first AS fleet_position,
    sum(total_failures) OVER worst_first / sum(total_failures) OVER () AS cumulative_share,
    (sum(total_failures) OVER worst_first - total_failures) * 5 < sum(total_failures) OVER () * 4
        AS in_top_80
FROM $equipment_failures
WINDOW worst_first AS (ORDER BY total_failures DESC, name, equipment_id)

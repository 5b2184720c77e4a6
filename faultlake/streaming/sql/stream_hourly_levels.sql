WITH lines AS (
    SELECT *, coalesce(received_at > ts_utc + INTERVAL 24 HOUR, false) AS late
    FROM $judged_lines
    WHERE reason IS NULL
)
SELECT date_trunc('hour', ts_utc) AS hour_start,
    count(*) FILTER (NOT late AND type_msg = 'ERROR') AS errors,
    count(*) FILTER (NOT late AND type_msg = 'WARNING') AS warnings,
    count(*) FILTER (NOT late AND type_msg NOT IN ('ERROR', 'WARNING')) AS other_levels,
    count(*) FILTER (late) AS late_lines
FROM lines
GROUP BY ALL

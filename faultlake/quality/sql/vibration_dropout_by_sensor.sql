WITH lines AS (
    SELECT *, reason = 'vibration_err' AS dropout,
        bool_or(reason IS NULL AND type_msg = 'ERROR') OVER (PARTITION BY id) AS covered
    FROM $judged_lines
)
SELECT sensor_id,
    count(*) FILTER (dropout) AS dropout_lines,
    count(*) FILTER (reason IS NULL) AS readable_lines,
    dropout_lines / (dropout_lines + readable_lines) AS dropout_share,
    count(DISTINCT id) FILTER (dropout AND type_msg = 'ERROR' AND NOT covered) AS lost_failures
FROM lines
GROUP BY sensor_id
HAVING dropout_lines > 0

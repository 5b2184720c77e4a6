WITH judged AS (
    SELECT sensor_id, type_msg, (epoch_us(ts_utc) - epoch_us(received_at)) / 1e6 AS seconds_ahead,
        CASE WHEN year(ts_utc) < 2000 THEN 'reset' WHEN seconds_ahead > 60 THEN 'ahead' END AS fault
    FROM $judged_lines
    WHERE reason IS NULL
)
SELECT sensor_id, count(*) AS line_count,
    count(*) FILTER (fault = 'reset') AS reset_lines,
    count(*) FILTER (fault = 'ahead') AS ahead_lines,
    max(seconds_ahead) FILTER (fault = 'ahead') AS max_ahead_seconds,
    count(fault) FILTER (type_msg = 'ERROR') AS misdated_errors
FROM judged
GROUP BY sensor_id
HAVING count(fault) > 0

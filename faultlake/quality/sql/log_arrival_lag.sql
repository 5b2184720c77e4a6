WITH lags AS (
    SELECT received_at::DATE AS received_date,
        (epoch_us(received_at) - epoch_us(ts_utc)) / 1e6 AS seconds
    FROM $judged_lines
    WHERE reason IS NULL AND received_at IS NOT NULL
)
SELECT received_date, count(*) AS line_count,
    count(*) FILTER (seconds < 0) AS ahead,
    count(*) FILTER (seconds BETWEEN 0 AND 60) AS within_minute,
    count(*) FILTER (seconds > 60 AND seconds <= 3600) AS within_hour,
    count(*) FILTER (seconds > 3600 AND seconds <= 86400) AS within_day,
    count(*) FILTER (seconds > 86400) AS beyond_day,
    max(seconds) AS max_lag_seconds
FROM lags
GROUP BY received_date

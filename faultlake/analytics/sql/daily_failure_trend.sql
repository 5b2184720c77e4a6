WITH counted AS (
    SELECT group_name, ts_utc::DATE AS failure_date, count(*) AS n
    FROM $plausible_failures
    GROUP BY ALL
), calendar AS (
    SELECT group_name,
        unnest(generate_series(min(failure_date), max(failure_date), INTERVAL 1 DAY))::DATE
            AS failure_date
    FROM counted
    GROUP BY group_name
)
SELECT group_name, failure_date, coalesce(n, 0) AS failures,
    avg(coalesce(n, 0)) OVER (by_day ROWS 6 PRECEDING) AS avg_7d,
    (sum(n) OVER by_day)::BIGINT AS running_total
FROM calendar LEFT JOIN counted USING (group_name, failure_date)
WINDOW by_day AS (PARTITION BY group_name ORDER BY failure_date)

WITH measured AS (
    SELECT equipment_id, unnest(['temperature', 'vibration']) AS metric,
        unnest([temperature, vibration])::DOUBLE AS value
    FROM $failures
)
SELECT equipment_id, metric, count(*) AS value_count, quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.95) AS p95, quantile_cont(value, 0.99) AS p99
FROM measured
WHERE isfinite(value)
GROUP BY ALL

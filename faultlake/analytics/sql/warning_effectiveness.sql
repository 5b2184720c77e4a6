WITH outcomes AS (
    SELECT warnings.sensor_id,
        first(errors.id ORDER BY errors.ts_utc, errors.id) AS error_id,
        min(epoch_us(errors.ts_utc) - epoch_us(warnings.ts_utc)) / 1e6 AS notice
    FROM (FROM bronze_readings WHERE type_msg = 'WARNING') AS warnings
    LEFT JOIN (FROM bronze_readings WHERE type_msg = 'ERROR') AS errors
        ON errors.sensor_id = warnings.sensor_id
        AND errors.ts_utc > warnings.ts_utc AND errors.ts_utc <= warnings.ts_utc + INTERVAL 24 HOUR
    GROUP BY warnings.id, warnings.sensor_id
)
SELECT sensor_id, count(*) AS warnings, count(error_id) AS confirmed,
    confirmed / warnings AS confirmed_share, count(DISTINCT error_id) AS errors_announced,
    avg(notice) AS avg_notice_seconds
FROM outcomes
GROUP BY sensor_id

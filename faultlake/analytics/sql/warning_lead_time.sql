WITH warnings AS (
    SELECT sensor_id, ts_utc, min(id) AS id FROM bronze_readings WHERE type_msg = 'WARNING'
    GROUP BY ALL
), matched AS (
    SELECT errors.*, warnings.id AS nearest_id,
        (epoch_us(errors.ts_utc) - epoch_us(warnings.ts_utc)) / 1e6 AS seconds
    FROM (FROM bronze_readings WHERE type_msg = 'ERROR') AS errors
    ASOF LEFT JOIN warnings
        ON errors.sensor_id = warnings.sensor_id AND errors.ts_utc > warnings.ts_utc
)
SELECT id, sensor_id, ts_utc,
    CASE WHEN seconds <= 7 * 86400 THEN nearest_id END AS warning_id,
    CASE WHEN seconds <= 7 * 86400 THEN seconds END AS lead_seconds
FROM matched

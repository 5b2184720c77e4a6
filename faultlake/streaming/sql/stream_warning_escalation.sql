WITH errors AS (
    SELECT sensor_id, ts_utc, min(id) AS id FROM bronze_readings WHERE type_msg = 'ERROR'
    GROUP BY ALL
), matched AS (
    SELECT warnings.*, errors.id AS nearest_id,
        (epoch_us(errors.ts_utc) - epoch_us(warnings.ts_utc)) / 1e6 AS seconds
    FROM (FROM bronze_readings WHERE type_msg = 'WARNING') AS warnings
    ASOF LEFT JOIN errors
        ON warnings.sensor_id = errors.sensor_id AND warnings.ts_utc < errors.ts_utc
)
SELECT id AS warning_id, sensor_id, ts_utc AS warned_at,
    CASE WHEN seconds <= 3600 THEN nearest_id END AS error_id,
    CASE WHEN seconds <= 3600 THEN seconds END AS delay_seconds
FROM matched

WITH timed AS (
    SELECT sensor_id, vibration,
        (epoch_us(ts_utc) - epoch_us(TIMESTAMP '2025-01-01')) / 86400e6 AS days
    FROM bronze_readings
    WHERE isfinite(vibration) AND ts_utc >= DATE '2000-01-01' AND ts_utc < DATE '2025-01-01'
)
SELECT sensor_id, count(*) AS reading_count, regr_slope(vibration, days) AS slope_per_day,
    regr_intercept(vibration, days) AS fitted_vibration,
    CASE WHEN min(vibration) < max(vibration) THEN regr_r2(vibration, days) END AS r_squared
FROM timed
GROUP BY sensor_id
HAVING count(*) >= 10 AND min(days) < max(days)

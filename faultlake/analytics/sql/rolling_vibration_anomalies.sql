SELECT id, sensor_id, ts_utc, vibration,
    avg(vibration) OVER baseline AS baseline_mean,
    stddev_samp(vibration) OVER baseline AS baseline_sd,
    (vibration - baseline_mean) / baseline_sd AS z_score
FROM bronze_readings
WHERE isfinite(vibration)
WINDOW baseline AS (
    PARTITION BY sensor_id ORDER BY ts_utc, id ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER baseline = 20
    AND min(vibration) OVER baseline < max(vibration) OVER baseline
    AND abs(z_score) > 4

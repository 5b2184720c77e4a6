WITH finite AS (
    SELECT * FROM bronze_readings WHERE isfinite(temperature) AND isfinite(vibration)
), models AS (
    SELECT sensor_id, avg(temperature) AS mean_t, avg(vibration) AS mean_v,
        var_samp(temperature) AS var_t, var_samp(vibration) AS var_v,
        covar_samp(temperature, vibration) AS cov
    FROM finite
    WHERE ts_utc < DATE '2024-10-01'
    GROUP BY sensor_id
    HAVING count(*) >= 20 AND min(temperature) < max(temperature)
        AND min(vibration) < max(vibration) AND abs(corr(temperature, vibration)) < 0.999
), offsets AS (
    SELECT *, temperature - mean_t AS t, vibration - mean_v AS v
    FROM finite LEFT JOIN models USING (sensor_id)
    WHERE ts_utc >= DATE '2024-10-01'
)
SELECT id, sensor_id, ts_utc,
    (t * t * var_v - 2 * t * v * cov + v * v * var_t) / (var_t * var_v - cov * cov) AS score,
    score > 13.8 AS is_anomaly
FROM offsets

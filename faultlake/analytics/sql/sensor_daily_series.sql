WITH days AS (
    SELECT sensor_id, ts_utc::DATE AS day, count(*) AS readings,
        avg(temperature) AS temperature, avg(vibration) AS vibration
    FROM bronze_readings
    WHERE isfinite(temperature) AND isfinite(vibration)
        AND ts_utc >= DATE '2000-01-01' AND ts_utc < DATE '2025-01-01'
    GROUP BY ALL
), calendar AS (
    SELECT sensor_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM days
    GROUP BY sensor_id
), placed AS (
    SELECT calendar.*, earlier, later,
        coalesce((calendar.day - earlier.day) / nullif(later.day - earlier.day, 0), 0) AS share
    FROM calendar
    ASOF JOIN days AS earlier
        ON earlier.sensor_id = calendar.sensor_id AND calendar.day >= earlier.day
    ASOF JOIN days AS later
        ON later.sensor_id = calendar.sensor_id AND calendar.day <= later.day
)
SELECT sensor_id, day AS reading_date, if(share = 0, earlier.readings, 0) AS reading_count,
    earlier.temperature + share * (later.temperature - earlier.temperature) AS temperature,
    earlier.vibration + share * (later.vibration - earlier.vibration) AS vibration,
    greatest(later.day - earlier.day - 1, 0)::INT AS gap_days
FROM placed

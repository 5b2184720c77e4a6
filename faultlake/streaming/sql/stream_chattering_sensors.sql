WITH marked AS (
    SELECT *, coalesce(ts_utc > lag(ts_utc) OVER in_order + INTERVAL 60 SECOND, true) AS opens
    FROM bronze_readings
    WINDOW in_order AS (PARTITION BY sensor_id ORDER BY ts_utc)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY sensor_id ORDER BY ts_utc) AS burst FROM marked
)
SELECT sensor_id, min(ts_utc) AS started_at, max(ts_utc) AS ended_at, count(*) AS messages,
    count(*) FILTER (type_msg = 'ERROR') AS errors
FROM numbered
GROUP BY sensor_id, burst
HAVING count(*) >= 5

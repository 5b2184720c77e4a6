-- The episodes of a relation named silver.
WITH marked AS (
    SELECT *, coalesce(ts_utc > lag(ts_utc) OVER in_order + INTERVAL 30 MINUTE, true) AS opens
    FROM silver
    WINDOW in_order AS (PARTITION BY equipment_id ORDER BY ts_utc)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY equipment_id ORDER BY ts_utc) AS episode
    FROM marked
)
SELECT equipment_id, group_name, min(ts_utc) AS started_at, max(ts_utc) AS ended_at,
    count(*) AS failures, count(DISTINCT sensor_id) AS sensors,
    first(sensor_id ORDER BY ts_utc, sensor_id) AS first_sensor_id
FROM numbered
GROUP BY equipment_id, group_name, episode

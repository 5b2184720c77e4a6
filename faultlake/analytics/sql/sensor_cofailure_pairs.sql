WITH cells AS (
    SELECT *, count(*) OVER (PARTITION BY sensor_id) AS slots
    FROM (
        SELECT DISTINCT equipment_id, sensor_id, time_bucket(INTERVAL 10 MINUTE, ts_utc) AS slot
        FROM $failures
    )
)
SELECT equipment_id, a.sensor_id AS sensor_a, b.sensor_id AS sensor_b, count(*) AS shared_slots,
    a.slots AS slots_a, b.slots AS slots_b, count(*) / (a.slots + b.slots - count(*)) AS jaccard
FROM cells AS a JOIN cells AS b USING (equipment_id, slot)
WHERE a.sensor_id < b.sensor_id
GROUP BY equipment_id, a.sensor_id, b.sensor_id, a.slots, b.slots
HAVING count(*) >= 3

WITH starts AS (
    SELECT equipment_id, group_name, epoch_us(started_at) AS micros
    FROM $failure_episodes JOIN bronze_equipment USING (equipment_id)
)
SELECT a.equipment_id AS from_equipment_id, b.equipment_id AS to_equipment_id, group_name,
    count(*) AS followed_episodes, avg((b.micros - a.micros) / 1e6) AS avg_delay_seconds
FROM starts AS a JOIN starts AS b USING (group_name)
WHERE a.equipment_id <> b.equipment_id AND b.micros > a.micros AND b.micros <= a.micros + 600000000
GROUP BY ALL
HAVING count(*) >= 2

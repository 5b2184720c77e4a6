WITH silver AS $plausible_failures,
timed AS (
    SELECT equipment_id, group_name, epoch(started_at) AS started,
        min(epoch(started_at)) OVER (PARTITION BY equipment_id) AS origin,
        epoch(TIMESTAMP '2025-01-01') - origin AS watched
    FROM $episodes_of_silver
)
SELECT equipment_id, group_name, count(*) + 1 AS episodes, watched / 86400 AS days_watched,
    (avg(started - origin) - watched / 2) / (watched / sqrt(12 * count(*))) AS trend_score,
    CASE WHEN trend_score > 1.96 THEN 'worsening'
         WHEN trend_score < -1.96 THEN 'improving'
         ELSE 'steady' END AS trend
FROM timed
WHERE started > origin
GROUP BY equipment_id, group_name, watched
HAVING episodes >= 5

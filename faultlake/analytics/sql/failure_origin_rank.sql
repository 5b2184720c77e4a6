WITH RECURSIVE links AS $failure_propagation_links,
nodes AS (
    SELECT DISTINCT unnest([from_equipment_id, to_equipment_id]) AS equipment_id, group_name
    FROM links
), handovers (giver, receiver, share) AS (
    SELECT to_equipment_id, from_equipment_id,
        followed_episodes / sum(followed_episodes) OVER (PARTITION BY to_equipment_id)
    FROM links
    UNION ALL
    SELECT givers.equipment_id, receivers.equipment_id, 1 / (SELECT count(*) FROM nodes)
    FROM nodes AS givers, nodes AS receivers
    WHERE givers.equipment_id NOT IN (SELECT to_equipment_id FROM links)
    UNION ALL
    SELECT equipment_id, equipment_id, 0 FROM nodes
), scores (step, equipment_id, origin_score) AS (
    SELECT 0, equipment_id, 1 / count(*) OVER () FROM nodes
    UNION ALL
    SELECT step + 1, receiver, 0.15 / count(*) OVER () + 0.85 * sum(origin_score * share)
    FROM scores JOIN handovers ON giver = equipment_id
    WHERE step < 20
    GROUP BY step, receiver
)
SELECT equipment_id, group_name, origin_score FROM nodes JOIN scores USING (equipment_id)
WHERE step = 20

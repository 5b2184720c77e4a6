WITH spells AS (
    SELECT group_name, is_completed, floor(spell_hours / 24)::INT AS spell_days FROM $uptime_spells
), steps AS (
    SELECT group_name, points.spell_days, count(*) AS at_risk,
        count(*) FILTER (is_completed AND spells.spell_days = points.spell_days) AS completed
    FROM (SELECT DISTINCT group_name, spell_days FROM spells WHERE is_completed) AS points
    JOIN spells USING (group_name)
    WHERE spells.spell_days >= points.spell_days
    GROUP BY ALL
)
SELECT *,
    product(1 - completed / at_risk) OVER (PARTITION BY group_name ORDER BY spell_days) AS survival
FROM steps

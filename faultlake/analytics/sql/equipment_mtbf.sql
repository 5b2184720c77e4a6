SELECT equipment_id, count(started_at) AS episodes,
    avg(spell_hours) FILTER (is_completed) AS mtbf_hours,
    min(spell_hours) FILTER (is_completed) AS min_uptime_hours,
    avg((epoch_us(ended_at) - epoch_us(started_at)) / 60e6) AS avg_episode_minutes,
    max(ended_at) AS last_failure_at
FROM bronze_equipment LEFT JOIN $uptime_spells USING (equipment_id)
GROUP BY equipment_id

WITH reports AS (
    SELECT 'report_top_equipment_per_group' AS report, group_name AS row_key, group_name,
        ['Grupo', 'Equipamento', 'Total de Falhas'] AS labels, [group_name, name] AS texts,
        [NULL, NULL, total_failures] AS integers, []::DOUBLE[] AS averages
    FROM $report_top_equipment_per_group
    UNION ALL
    SELECT 'report_group_average', equipment_id::VARCHAR, group_name,
        ['ID Equipamento', 'Nome do Equipamento', 'Grupo', 'Média de Falhas por Ativo'],
        [NULL, name, group_name], [equipment_id], [NULL, NULL, NULL, avg_failures_per_asset]
    FROM $report_group_average
    WHERE regexp_matches(name, 'pump|compressor|válvula', 'i')
        AND regexp_matches(avg_failures_per_asset::VARCHAR, '^[1-8]')
    UNION ALL
    SELECT 'report_sensor_ranking', sensor_id::VARCHAR, group_name,
        ['ID Equipamento', 'Nome do Equipamento', 'Grupo', 'ID Sensor', 'Total Falhas',
         'Rank no Equipamento', 'Rank no Grupo'],
        [NULL, name, group_name],
        [equipment_id, NULL, NULL, sensor_id, sensor_failures, sensor_rank_by_equipment,
         sensor_rank_by_equipment_group],
        []
    FROM $report_sensor_ranking
    WHERE regexp_matches(name, 'pump|compressor|válvula', 'i')
        AND sensor_rank_by_equipment % 10 BETWEEN 1 AND 5
)
SELECT report, row_key, generate_subscripts(labels, 1)::INT AS column_no, unnest(labels) AS label,
    unnest(texts) AS text_value, unnest(integers) AS integer_value,
    unnest(averages) AS average_value
FROM reports
WHERE regexp_matches(group_name, '^(util|gas|injeção)', 'i')

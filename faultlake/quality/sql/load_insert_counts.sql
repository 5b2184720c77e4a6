WITH logs AS (SELECT * FROM $selected_files WHERE input_kind = 'log'),
fates AS (
    SELECT file_id,
        CASE WHEN reason IS NOT NULL THEN 'rejected'
             WHEN NOT is_valid THEN 'bad_level'
             WHEN copy_no > 1 THEN 'repeated'
             WHEN file_rank > 1 OR id IN (SELECT id FROM bronze_readings) THEN 'already_stored'
             ELSE 'inserted' END AS fate
    FROM (
        SELECT *, reason IS NULL AND type_msg IN ('ERROR', 'WARNING') AS is_valid,
            row_number() OVER (PARTITION BY id, is_valid, file_id) AS copy_no,
            rank() OVER (PARTITION BY id, is_valid ORDER BY landed_at, file_id) AS file_rank
        FROM $judged_lines JOIN logs USING (file_id)
    )
)
SELECT file_id, folder, count(fate) AS line_count,
    count(*) FILTER (fate = 'rejected') AS rejected,
    count(*) FILTER (fate = 'bad_level') AS bad_level,
    count(*) FILTER (fate = 'repeated') AS repeated,
    count(*) FILTER (fate = 'already_stored') AS already_stored,
    count(*) FILTER (fate = 'inserted') AS inserted
FROM logs LEFT JOIN fates USING (file_id)
GROUP BY ALL

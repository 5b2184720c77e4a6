WITH documents AS (
    SELECT file_id, CASE WHEN json_valid(file_text) THEN file_text::JSON END AS document
    FROM landing_files
    WHERE file_name GLOB '*equipment*.json' AND file_name NOT LIKE '.%'
), listed AS (
    SELECT file_id,
        CASE json_type(document) WHEN 'OBJECT' THEN [document]
             WHEN 'ARRAY' THEN json_extract(document, '$[*]') END AS items
    FROM documents
), records AS (
    SELECT file_id,
        unnest(if(len([1 FOR item IN items IF json_type(item) <> 'OBJECT']) = 0, items, [NULL]))
            AS record
    FROM listed
)
SELECT file_id,
    CASE WHEN json_type(record, '$.equipment_id') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(record ->> '$.equipment_id' AS BIGINT) END AS equipment_id,
    record ->> '$.name' AS name,
    record ->> '$.group_name' AS group_name,
    CASE WHEN record IS NULL THEN 'bad_file'
         WHEN equipment_id IS NULL OR name IS NULL OR group_name IS NULL THEN 'incomplete'
         ELSE 'ok' END AS status
FROM records

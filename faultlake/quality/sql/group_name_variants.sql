WITH spelt AS (
    SELECT group_name, count(*) AS assets,
        lower(nfc_normalize(regexp_replace(group_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'))) AS folded
    FROM bronze_equipment
    GROUP BY group_name
)
SELECT group_name, assets,
    first(group_name) OVER (PARTITION BY folded ORDER BY assets DESC, group_name) AS usual_name,
    count(*) OVER (PARTITION BY folded) AS spellings
FROM spelt
QUALIFY spellings > 1

WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY ts_utc, id) AS n, count(*) OVER () AS total
    FROM bronze_readings
)
SELECT ((n - 1) * 10 // total + 1)::INT AS slice_no,
    count(*) AS row_count, count(*) FILTER (type_msg = 'ERROR') AS error_count,
    arg_min(id, n) AS first_id, min(ts_utc) AS first_ts,
    arg_max(id, n) AS last_id, max(ts_utc) AS last_ts
FROM numbered
GROUP BY ALL

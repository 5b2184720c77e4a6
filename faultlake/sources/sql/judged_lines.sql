-- Every log line with the values that can be read from it; reason is null if it is readable.
WITH stripped AS (
    SELECT *, regexp_replace(raw_line, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS line
    FROM log_lines
), cut AS (
    SELECT *,
        regexp_extract(
            line, '^\[(\d{4})[-/](\d\d?)[-/](\d\d?)(?:[ T](\d\d?):(\d\d?):(\d\d?))?\]',
            ['y', 'mo', 'd', 'h', 'mi', 's']) AS stamp,
        regexp_extract(
            line, '(?s)^[^\t]*\t([^\t]*)\t([^\t]*)\t[\s\v\x85\pZ]*(.*)$',
            ['level', 'sensor', 'metrics']) AS fields
    FROM stripped
), parts AS (
    SELECT *,
        try(make_date(stamp.y::INT, stamp.mo::INT, stamp.d::INT)) AS on_day,
        coalesce(try_cast(stamp.h AS INT), 0) AS h,
        coalesce(try_cast(stamp.mi AS INT), 0) AS mi,
        coalesce(try_cast(stamp.s AS INT), 0) AS s,
        try_cast(regexp_extract(fields.sensor, '\[(\d+)\]', 1) AS BIGINT) AS sensor_id,
        [regexp_extract(piece, '([^\s\v\x85\pZ]+)[\s\v\x85\pZ]*$', 1)
         FOR piece IN string_split(regexp_replace(fields.metrics, '(?s)^\((.*)\)$', '\1'), ',')
        ] AS tokens
    FROM cut
), typed AS (
    SELECT *,
        CASE WHEN stamp.y <> '0000' AND h < 24 AND mi < 60 AND s < 60
             THEN on_day + to_seconds(h * 3600 + mi * 60 + s) END AS ts_utc,
        [CASE WHEN regexp_full_match(
                  token, '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity|nan)')
              THEN coalesce(try(token::DOUBLE::FLOAT), if(token LIKE '-%', '-inf', 'inf')::FLOAT)
         END FOR token IN tokens] AS readings
    FROM parts
)
SELECT file_id, received_at, raw_line,
    strftime(ts_utc, '%Y-%m-%dT%H:%M:%S') || '_' || sensor_id AS id,
    fields.level AS type_msg, sensor_id, readings[1] AS temperature, readings[2] AS vibration,
    ts_utc,
    CASE WHEN coalesce(line, '') = '' THEN 'blank'
         WHEN stamp.y = '' THEN 'bad_timestamp'
         WHEN ts_utc IS NULL THEN 'bad_calendar'
         WHEN len(string_split(line, chr(9))) < 4 THEN 'too_few_fields'
         WHEN sensor_id IS NULL OR len(tokens) <> 2 OR readings[1] IS NULL THEN 'unparsable'
         WHEN lower(tokens[2]) = 'err' THEN 'vibration_err'
         WHEN readings[2] IS NULL THEN 'unparsable' END AS reason
FROM typed

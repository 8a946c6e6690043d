-- The well-formed series lines; `known_loads` keeps each hour's last one that has a load.
parsed_series AS (
    SELECT
        line_id,
        try_cast(fields[1] AS BIGINT) AS series_id,
        try_strptime(fields[2], '%Y-%m-%d %H:00:00') AS ts,
        [
            CASE
                WHEN regexp_full_match(field, ' *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN) *')
                    AND NOT isinf(try_cast(trim(field) AS DOUBLE))
                THEN try_cast(trim(field) AS DOUBLE)
            END
            FOR field IN fields[3:4]
        ] AS numbers,
        numbers[1] AS load,
        numbers[2] AS temperature
    FROM (SELECT *, string_split(line, '|') AS fields FROM series_lines)
    WHERE regexp_full_match(fields[1], '[+-]?[0-9]+')
        AND regexp_full_match(fields[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01]?[0-9]|2[0-3]):00:00')
        AND fields[2] >= '0001'
        AND series_id IS NOT NULL AND ts IS NOT NULL
        AND load IS NOT NULL AND temperature IS NOT NULL
),
known_loads AS (
    SELECT *
    FROM parsed_series
    WHERE NOT isnan(load)
    QUALIFY line_id = max(line_id) OVER (PARTITION BY series_id, ts)
)

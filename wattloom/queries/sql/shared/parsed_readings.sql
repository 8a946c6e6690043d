-- Every reading line with its fields and the first fault; `accepted` are those without one.
parsed_readings AS (
    SELECT
        line_id,
        file_name,
        fields,
        if(regexp_full_match(fields[1], '[+-]?[0-9]+'), try_cast(fields[1] AS BIGINT), NULL)
            AS meter_id,
        if(
            regexp_full_match(fields[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND fields[2] >= '0001',
            try_cast(fields[2] AS DATE),
            NULL
        ) AS read_date,
        if(regexp_full_match(fields[3], '[+-]?[0-9]+'), try_cast(fields[3] AS INTEGER), NULL)
            AS read_hour,
        [
            CASE
                WHEN regexp_full_match(field, ' *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN) *')
                    AND NOT isinf(try_cast(trim(field) AS DOUBLE))
                THEN try_cast(trim(field) AS DOUBLE)
            END
            FOR field IN fields[4:5]
        ] AS numbers,
        numbers[1] AS reading,
        numbers[2] AS temperature,
        CASE
            WHEN len(fields) < 5 THEN 'fields'
            WHEN meter_id IS NULL THEN 'meter_id'
            WHEN read_date IS NULL THEN 'date'
            WHEN read_hour IS NULL OR read_hour NOT BETWEEN 0 AND 23 THEN 'hour'
            WHEN reading IS NULL THEN 'reading'
            WHEN temperature IS NULL THEN 'temperature'
        END AS reject_reason
    FROM (SELECT *, string_split(line, ',') AS fields FROM reading_lines)
),
accepted AS (SELECT * FROM parsed_readings WHERE reject_reason IS NULL)

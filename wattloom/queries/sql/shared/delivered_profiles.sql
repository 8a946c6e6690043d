-- Each meter's last well-formed profile line.
parsed_profiles AS (
    SELECT
        line_id,
        try_cast(fields[1] AS BIGINT) AS meter_id,
        [
            CASE
                WHEN regexp_full_match(field, ' *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN) *')
                    AND NOT isinf(try_cast(trim(field) AS DOUBLE))
                THEN try_cast(trim(field) AS DOUBLE)
            END
            FOR field IN string_split(fields[2], ',')[:24] || string_split(fields[3], ',')[:24]
        ] AS numbers
    FROM (SELECT *, string_split(line, '|') AS fields FROM profile_lines)
    WHERE regexp_full_match(fields[1], '[+-]?[0-9]+')
),
delivered_profiles AS (
    SELECT
        meter_id,
        line_id,
        numbers[:24] AS hourly_mean,
        numbers[25:] AS hourly_std,
        count(*) OVER (PARTITION BY meter_id) AS n_versions
    FROM parsed_profiles
    WHERE meter_id IS NOT NULL AND list_count(numbers) = 48
    QUALIFY line_id = max(line_id) OVER (PARTITION BY meter_id)
)

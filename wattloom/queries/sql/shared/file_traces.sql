-- The trace of every file whose first line is well-formed; `complete` ones hold no NaN.
first_lines AS (
    SELECT
        file_name,
        [
            CASE
                WHEN regexp_full_match(field, ' *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN) *')
                    AND NOT isinf(try_cast(trim(field) AS DOUBLE))
                THEN try_cast(trim(field) AS DOUBLE)
            END
            FOR field IN string_split(rtrim(line, '|'), '|')
        ] AS trace
    FROM trace_lines
    QUALIFY line_id = min(line_id) OVER (PARTITION BY file_name)
),
file_traces AS (
    SELECT *, NOT isnan(list_max(trace)) AS complete
    FROM first_lines
    WHERE list_count(trace) = len(trace)
),
trace_steps AS (
    SELECT
        file_name,
        complete,
        unnest(range(len(trace)))::INTEGER AS step,
        unnest(trace) AS temperature,
        len(trace)::INTEGER AS trace_length
    FROM file_traces
)

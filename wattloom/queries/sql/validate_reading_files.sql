WITH
${parsed_readings},
placed AS (
    SELECT
        *,
        reject_reason IS NULL AS good,
        row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no,
        row_number() OVER (PARTITION BY good, meter_id, read_date, read_hour ORDER BY line_id) > 1
            AS repeated
    FROM parsed_readings
)
SELECT
    file_name,
    count(*) AS n_lines,
    count(*) FILTER (NOT good) AS n_malformed,
    min(line_no) FILTER (NOT good) AS first_bad_line,
    count(*) FILTER (good AND len(fields) > 5) AS n_extra,
    count(*) FILTER (good AND (isnan(reading) OR isnan(temperature))) AS n_nan,
    count(*) FILTER (good AND repeated) AS n_repeated,
    bool_and(good) AS accepted
FROM placed
GROUP BY file_name

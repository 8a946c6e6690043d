WITH
${slotted_readings},
model_input AS (SELECT * FROM slotted WHERE reading IS NOT NULL),
${history},
causes AS (
    SELECT
        read_hour,
        count(*) AS n,
        CASE
            WHEN n < 10 THEN 'too_few'
            WHEN NOT bool_and(isfinite(reading)) THEN 'nan_input'
            WHEN count(DISTINCT reading) = 1 THEN 'stuck'
            WHEN count(t) FILTER (row_no > 3) = 0 THEN 'no_temperature'
            WHEN max(t) FILTER (row_no > 3) <= 20 THEN 'never_warm'
            WHEN min(t) FILTER (row_no > 3) >= 5 THEN 'never_cold'
            ELSE 'none'
        END AS cause
    FROM history
    GROUP BY meter_id, read_hour
)
SELECT
    read_hour,
    cause,
    count(*) AS n_groups,
    sum(n)::BIGINT AS n_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY read_hour) AS group_share
FROM causes
GROUP BY read_hour, cause

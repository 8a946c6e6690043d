WITH
${slotted_readings},
${current_readings},
${parsed_series},
${both_origins},
load_counts AS (
    SELECT
        read_hour,
        load,
        count(*) FILTER (origin = 'measured') AS measured,
        count(*) FILTER (origin = 'synthetic') AS synthetic
    FROM (SELECT *, unnest([hour(ts), -1])::INTEGER AS read_hour FROM both_origins)
    GROUP BY ALL
),
shares AS (
    SELECT
        read_hour,
        (sum(measured) OVER whole)::BIGINT AS n_measured,
        (sum(synthetic) OVER whole)::BIGINT AS n_synthetic,
        sum(measured) OVER at_or_below / n_measured AS measured_share,
        sum(synthetic) OVER at_or_below / n_synthetic AS synthetic_share
    FROM load_counts
    WINDOW whole AS (PARTITION BY read_hour), at_or_below AS (PARTITION BY read_hour ORDER BY load)
)
SELECT read_hour, n_measured, n_synthetic, max(abs(measured_share - synthetic_share)) AS ks_distance
FROM shares
WHERE n_measured > 0 AND n_synthetic > 0
GROUP BY ALL

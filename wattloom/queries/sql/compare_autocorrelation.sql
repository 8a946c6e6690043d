WITH
${slotted_readings},
${current_readings},
${parsed_series},
${both_origins},
later AS (
    SELECT *, ts - to_hours(lag_hours) AS earlier_ts
    FROM (SELECT *, unnest([1, 24, 48, 72, 168]) AS lag_hours FROM both_origins)
)
SELECT
    later.origin,
    later.home_id,
    lag_hours,
    count(earlier.load) AS n_pairs,
    CASE
        WHEN n_pairs >= 3
            AND count(DISTINCT earlier.load) > 1
            AND count(DISTINCT later.load) FILTER (earlier.load IS NOT NULL) > 1
        THEN corr(later.load, earlier.load)
    END AS correlation
FROM later LEFT JOIN both_origins AS earlier
    ON later.origin = earlier.origin AND later.home_id = earlier.home_id AND earlier_ts = earlier.ts
GROUP BY later.origin, later.home_id, lag_hours

WITH
${slotted_readings},
${current_readings},
${parsed_series},
${both_origins},
ramps AS (
    SELECT later.origin, hour(later.ts)::INTEGER AS read_hour, later.load - earlier.load AS ramp
    FROM both_origins AS later
        JOIN both_origins AS earlier
            ON later.origin = earlier.origin
            AND later.home_id = earlier.home_id
            AND later.ts = earlier.ts + INTERVAL 1 HOUR
)
SELECT
    origin,
    read_hour,
    count(*) AS n_ramps,
    avg(ramp) AS mean_ramp,
    avg(abs(ramp)) AS mean_size,
    stddev_pop(ramp) AS std_ramp
FROM ramps
GROUP BY ALL

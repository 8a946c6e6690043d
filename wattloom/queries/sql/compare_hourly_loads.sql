WITH
${slotted_readings},
${current_readings},
${parsed_series},
${both_origins},
homes AS (
    SELECT origin, hour(ts)::INTEGER AS read_hour, home_id, avg(load) AS mean
    FROM both_origins
    GROUP BY ALL
),
among_homes AS (
    SELECT origin, read_hour, count(*) AS n_homes, stddev_pop(mean) AS between_std
    FROM homes
    GROUP BY ALL
),
among_loads AS (
    SELECT
        origin,
        hour(ts)::INTEGER AS read_hour,
        count(*) AS n_rows,
        avg(load) AS mean_load,
        stddev_pop(load) AS std_load
    FROM both_origins
    GROUP BY ALL
)
SELECT origin, read_hour, n_rows, n_homes, mean_load, std_load, between_std
FROM among_loads JOIN among_homes USING (origin, read_hour)

WITH
${slotted_readings},
${current_readings},
${parsed_series},
${both_origins},
excesses AS (
    SELECT
        *,
        greatest(0, 2 * avg(load) OVER (PARTITION BY origin, home_id)) AS grid_limit,
        load - grid_limit AS excess
    FROM both_origins
)
SELECT
    origin,
    home_id,
    count(*) AS n_rows,
    max(grid_limit) AS grid_limit,
    -- The state is the present deficit and the greatest so far.
    list_reduce(
        list([excess, 0] ORDER BY ts),
        lambda state, hour: [greatest(0, state[1] + hour[1]), greatest(state[2], state[1] + hour[1])],
        [0, 0]::DOUBLE[]
    )[2] AS capacity_kwh,
    max(greatest(0, excess)) AS power_kw,
    sum(greatest(0, excess)) AS shifted_kwh
FROM excesses
GROUP BY origin, home_id

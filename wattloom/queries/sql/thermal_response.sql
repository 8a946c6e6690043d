WITH
temperatures AS (
    SELECT
        meter_id,
        read_date,
        read_hour,
        temperature AS t,
        min(t) FILTER (isfinite(t)) OVER (PARTITION BY meter_id) AS lowest
    FROM meter_readings
    WHERE read_date IS NOT NULL AND read_hour BETWEEN 0 AND 23 AND t IS NOT NULL
),
responses AS (
    SELECT
        *,
        [
            if(
                isfinite(t),
                least(0.2, greatest(0,
                    0.15 + slopes[1] * (least(t, 12) - lowest)
                    + slopes[2] * (least(greatest(t, 12), 20) - 12)
                    + slopes[3] * greatest(0, t - 20)
                )),
                'NaN'::DOUBLE
            )
            FOR slopes IN [
                [-0.0059, 0.0155, 0.2233],
                [-0.0136, -0.0049, 0.0315],
                [-0.0079, 0.0112, 0.1365],
                [-0.0146, 0.0034, 0.0774]
            ]::DOUBLE[][]::FLOAT[][]
        ] AS loads
    FROM temperatures
)
SELECT
    meter_id,
    read_date,
    read_hour,
    t AS temperature,
    loads[1] AS thermal_0,
    loads[2] AS thermal_1,
    loads[3] AS thermal_2,
    loads[4] AS thermal_3
FROM responses

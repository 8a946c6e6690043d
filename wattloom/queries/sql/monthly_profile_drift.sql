WITH
${slotted_readings},
model_input AS (SELECT * FROM usable),
${hourly_models},
trusted AS (
    SELECT
        *,
        stddev_pop(activity) OVER model > 1.5 * stddev_pop(reading) OVER model + 1e-6 AS unstable,
        if(unstable, reading, activity) AS load
    FROM modelled_rows
    WINDOW model AS (PARTITION BY meter_id, read_hour)
),
usual AS (
    SELECT meter_id, read_hour, avg(load) AS level, var_pop(load) AS variance
    FROM trusted
    GROUP BY ALL
),
month_hours AS (
    SELECT
        meter_id,
        read_hour,
        date_trunc('month', read_date)::DATE AS month_start,
        unstable,
        variance,
        count(*) AS weight,
        avg(load - level) AS difference
    FROM trusted JOIN usual USING (meter_id, read_hour)
    GROUP BY ALL
)
SELECT
    meter_id,
    month_start,
    sum(weight)::BIGINT AS n_rows,
    count(*) FILTER (unstable) AS n_unstable_hours,
    sum(weight * difference) / sum(weight) AS level_shift,
    sqrt(sum(weight * difference ** 2) / sum(weight)) AS drift,
    sqrt(avg(weight * difference ** 2 / (variance + 0.01 ** 2))) AS drift_score
FROM month_hours
GROUP BY ALL

${checked_plans},
-- The hourly rows of the plans that can run.
planned_steps AS MATERIALIZED (
    SELECT *, i % n_values AS step
    FROM (
        SELECT plan.*, file_name, len(trace) AS n_values, unnest(range(24 * n_days)) AS i
        FROM checked_plans AS plan JOIN file_traces ON trace_file = file_name
        WHERE status = 'ok'
    )
),
planned_weather AS (
    SELECT *, min(temperature) OVER (PARTITION BY series_id) AS lowest
    FROM planned_steps JOIN trace_steps USING (file_name, step)
),
planned_loads AS (
    SELECT
        *,
        least(0.2, greatest(0,
            base_load
            + '-0.0059'::FLOAT::DOUBLE * (least(temperature, break_low) - lowest)
            + '0.0155'::FLOAT::DOUBLE
                * (least(greatest(temperature, break_low), break_high) - break_low)
            + '0.2233'::FLOAT::DOUBLE * greatest(0, temperature - break_high)
        )) AS thermal,
        thermal + greatest(0, hourly_mean[i % 24 + 1]) AS raw
    FROM planned_weather
),
planned_hours AS (
    SELECT
        *,
        start_date + to_hours(i) AS ts,
        avg(raw) OVER (PARTITION BY series_id, i // 24) AS mean,
        if(raw > mean, mean + peak_ratio * (raw - mean), raw) AS load
    FROM planned_loads
)

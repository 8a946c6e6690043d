${file_traces},
${usable_profiles},
-- Every plan with its scenario, its profile's means and its first fault.
checked_plans AS (
    SELECT
        plan.*,
        scenario.* EXCLUDE (scenario_id),
        usable.hourly_mean,
        CASE
            WHEN (
                plan.scenario_id IS NOT NULL AND plan.meter_id IS NOT NULL
                AND isfinite(base_load) AND break_low <= break_high
            ) IS NOT TRUE THEN 'bad_plan'
            WHEN scenario.scenario_id IS NULL THEN 'no_scenario'
            WHEN (
                trace_file IS NOT NULL AND start_date IS NOT NULL
                AND n_days >= 1 AND isfinite(peak_ratio)
            ) IS NOT TRUE THEN 'bad_scenario'
            WHEN trace_file NOT IN (SELECT file_name FROM trace_lines) THEN 'no_trace'
            WHEN complete IS NOT TRUE THEN 'bad_trace'
            WHEN plan.meter_id NOT IN (SELECT meter_id FROM stored_profiles) THEN 'no_profile'
            WHEN usable.meter_id IS NULL THEN 'bad_profile'
            ELSE 'ok'
        END AS status
    FROM series_plans AS plan
        LEFT JOIN scenarios AS scenario ON plan.scenario_id = scenario.scenario_id
        LEFT JOIN file_traces ON trace_file = file_name
        LEFT JOIN usable_profiles AS usable ON plan.meter_id = usable.meter_id
)

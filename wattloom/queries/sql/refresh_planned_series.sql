WITH
${delivered_profiles},
ran_before AS (
    WITH
    ${checked_plans}
    SELECT series_id FROM checked_plans WHERE status = 'ok'
),
merged_profiles AS (
    SELECT meter_id, hourly_mean FROM delivered_profiles
    UNION ALL
    SELECT meter_id, hourly_mean FROM stored_profiles ANTI JOIN delivered_profiles USING (meter_id)
),
refreshed AS (
    WITH
    stored_profiles AS (SELECT * FROM merged_profiles),
    ${planned_hours}
    SELECT * FROM planned_hours
)
SELECT
    series_id,
    ts,
    scenario_id,
    load,
    temperature,
    CASE
        WHEN series_id NOT IN (SELECT series_id FROM ran_before) THEN 'added'
        WHEN meter_id IN (SELECT meter_id FROM delivered_profiles) THEN 'regenerated'
        ELSE 'kept'
    END AS outcome
FROM refreshed

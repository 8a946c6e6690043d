WITH
${parsed_series},
model_input AS (
    SELECT
        series_id AS meter_id,
        ts::DATE AS read_date,
        hour(ts)::INTEGER AS read_hour,
        load AS reading,
        temperature
    FROM parsed_series
),
${hourly_models},
${profile_hours}
SELECT meter_id AS series_id, read_hour, mean_activity, std_activity FROM profile_hours

WITH
${delivered_profiles},
merged AS (
    SELECT meter_id, hourly_mean, hourly_std, 'kept' AS outcome
    FROM stored_profiles ANTI JOIN delivered_profiles USING (meter_id)
    UNION ALL
    SELECT
        meter_id,
        hourly_mean,
        hourly_std,
        if(meter_id IN (SELECT meter_id FROM stored_profiles), 'updated', 'inserted')
    FROM delivered_profiles
)
SELECT
    meter_id,
    read_hour,
    hourly_mean[read_hour + 1] AS mean_activity,
    hourly_std[read_hour + 1] AS std_activity,
    outcome
FROM (SELECT *, unnest(range(24))::INTEGER AS read_hour FROM merged)

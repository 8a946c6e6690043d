WITH
${delivered_profiles}
SELECT
    meter_id,
    unnest(range(24))::INTEGER AS read_hour,
    unnest(hourly_mean) AS mean_activity,
    unnest(hourly_std) AS std_activity,
    line_id,
    n_versions
FROM delivered_profiles

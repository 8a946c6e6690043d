-- All 24 hours of every meter with a model, zeros standing in for the hours without one.
profile_hours AS (
    SELECT
        meter_id,
        read_hour,
        coalesce(n_rows, 0) AS n_rows,
        coalesce(mean_activity, 0) AS mean_activity,
        coalesce(std_activity, 0) AS std_activity
    FROM (SELECT DISTINCT meter_id, unnest(range(24))::INTEGER AS read_hour FROM activities)
        LEFT JOIN activities USING (meter_id, read_hour)
)

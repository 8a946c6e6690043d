WITH
${usable_profiles},
summaries AS (
    SELECT
        meter_id,
        avg(mean) AS mean_load,
        stddev_pop(mean) AS std_load,
        min(mean) AS min_load,
        max(mean) AS peak_load,
        first(hour ORDER BY mean DESC, hour)::INTEGER AS peak_hour,
        (count(*) FILTER (mean = 0))::INTEGER AS n_zero,
        (count(*) FILTER (mean < 0))::INTEGER AS n_negative
    FROM (SELECT *, unnest(hourly_mean) AS mean, unnest(range(24)) AS hour FROM usable_profiles)
    GROUP BY meter_id
)
SELECT meter_id, peak_hour IS NOT NULL AS usable, summaries.* EXCLUDE (meter_id)
FROM stored_profiles LEFT JOIN summaries USING (meter_id)

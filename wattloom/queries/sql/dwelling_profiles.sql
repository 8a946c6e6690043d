WITH
${slotted_readings},
${current_readings},
model_input AS (SELECT * FROM current_readings),
${hourly_models}
SELECT
    coalesce(nullif(lower(trim(meters.dwelling, ' ')), ''), 'unknown') AS dwelling,
    read_hour,
    count(*) AS n_meters,
    quantile_disc(mean_activity, 0.5) AS median_activity,
    quantile_disc(mean_activity, 0.25) AS lower_quartile,
    quantile_disc(mean_activity, 0.75) AS upper_quartile
FROM activities LEFT JOIN meters USING (meter_id)
GROUP BY ALL

WITH
${slotted_readings},
model_input AS (SELECT * FROM usable),
${hourly_models}
SELECT
    meter_id,
    if(isodow(read_date) >= 6, 'weekend', 'weekday') AS day_type,
    read_hour,
    count(*) AS n_rows,
    avg(activity) AS mean_activity,
    stddev_pop(activity) AS std_activity
FROM modelled_rows
GROUP BY ALL

WITH
${slotted_readings},
${current_readings},
model_input AS (SELECT * FROM current_readings),
${hourly_models}
SELECT
    meter_id,
    date_trunc('month', read_date)::DATE AS month_start,
    sum(reading) AS total_kwh,
    sum(b4 * cooling) AS cooling_kwh,
    sum(b5 * heating + b6 * cold) AS heating_kwh,
    sum(activity) AS activity_kwh
FROM modelled_rows
GROUP BY ALL

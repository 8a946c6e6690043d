WITH
${slotted_readings},
${current_readings},
model_input AS (SELECT * FROM current_readings),
${hourly_models}
SELECT meter_id, read_hour, n_rows, fit_status = 'ok' AS fitted, mean_activity, std_activity
FROM models JOIN activities USING (meter_id, read_hour, n_rows)

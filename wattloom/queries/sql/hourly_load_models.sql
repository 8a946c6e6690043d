WITH
${slotted_readings},
model_input AS (SELECT * FROM slotted WHERE reading IS NOT NULL),
${hourly_models}
SELECT meter_id, read_hour, n_rows, b0, b1, b2, b3, b4, b5, b6, fit_status
FROM models JOIN activities USING (meter_id, read_hour, n_rows)

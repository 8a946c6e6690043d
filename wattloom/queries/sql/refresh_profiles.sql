WITH
${slotted_readings},
${current_readings},
${corrected_readings},
model_input AS (SELECT * FROM corrected_readings),
${hourly_models},
${profile_hours}
SELECT * EXCLUDE (n_rows), meter_id IN (SELECT meter_id FROM counting) AS refreshed
FROM profile_hours

WITH
${parsed_readings},
model_input AS (SELECT * FROM accepted),
${hourly_models},
${profile_hours}
SELECT * EXCLUDE (n_rows) FROM profile_hours

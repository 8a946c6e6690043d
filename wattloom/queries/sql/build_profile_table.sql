WITH
${slotted_readings},
model_input AS (SELECT * FROM slotted WHERE reading IS NOT NULL),
${hourly_models},
${profile_hours}
SELECT * FROM profile_hours

WITH
${slotted_readings},
${current_readings},
${corrected_readings}
SELECT * FROM corrected_readings

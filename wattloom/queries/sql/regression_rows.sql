WITH
${slotted_readings},
model_input AS (SELECT * FROM slotted WHERE reading IS NOT NULL),
${history}
SELECT meter_id, read_hour, row_no, read_date, reading, lag1, lag2, lag3, cooling, heating, cold
FROM history
WHERE row_no > 3

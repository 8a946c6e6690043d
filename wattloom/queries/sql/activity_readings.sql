WITH
${slotted_readings},
model_input AS (SELECT * FROM usable),
${hourly_models}
SELECT meter_id, read_hour, row_no, read_date, reading, activity FROM modelled_rows

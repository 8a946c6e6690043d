WITH
${slotted_readings},
model_input AS (SELECT * FROM usable),
${history},
fit_input AS (SELECT * FROM history WHERE read_date < DATE '2024-06-17'),
${models},
${modelled_rows}
SELECT meter_id, read_date, read_hour, reading, activity - mean_activity AS excess
FROM modelled_rows JOIN activities USING (meter_id, read_hour)
WHERE fit_status = 'ok'
    AND read_date >= DATE '2024-06-17'
    AND abs(excess) > 3 * std_activity
    AND abs(excess) > 0.000001

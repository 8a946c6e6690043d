WITH
${slotted_readings},
${current_readings},
model_input AS (SELECT * FROM current_readings),
${hourly_models},
residuals AS (
    SELECT *, b0 + explained AS expected, reading - expected AS residual
    FROM modelled_rows JOIN activities USING (meter_id, read_hour)
    WHERE fit_status = 'ok' AND row_no > 3
)
SELECT meter_id, read_date, read_hour, reading, expected, residual / typical AS score
FROM (SELECT *, sqrt(avg(residual ** 2) OVER (PARTITION BY model_no)) AS typical FROM residuals)
WHERE abs(residual) > 3 * typical AND abs(residual) > 0.000001

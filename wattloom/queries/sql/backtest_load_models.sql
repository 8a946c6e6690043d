WITH
${slotted_readings},
${current_readings},
model_input AS (SELECT * FROM current_readings),
${history},
fit_input AS (SELECT * FROM history WHERE read_date < DATE '2024-06-17'),
${models},
${modelled_rows}
SELECT
    meter_id,
    count(*) AS n_tested,
    avg(abs(reading - b0 - explained)) AS model_mae,
    avg(abs(reading - lag1)) AS naive_mae
FROM modelled_rows JOIN activities USING (meter_id, read_hour)
WHERE fit_status = 'ok' AND read_date >= DATE '2024-06-17'
GROUP BY meter_id

WITH
${slotted_readings},
model_input AS (SELECT * FROM usable),
${hourly_models},
spreads AS (
    SELECT model_no, count(*) AS n_fit, count(*) * var_pop(reading) AS sst
    FROM history
    WHERE row_no > 3
    GROUP BY model_no
)
SELECT
    meter_id,
    read_hour,
    n_fit,
    1 - sse / nullif(sst, 0) AS r_squared,
    sqrt(sse / (n_fit - 7)) AS residual_sd,
    residual_sd * sqrt(cooling_factor) AS se_cooling,
    residual_sd * sqrt(heating_factor) AS se_heating,
    residual_sd * sqrt(cold_factor) AS se_cold
FROM models JOIN spreads USING (model_no)
WHERE fit_status = 'ok' AND n_rows >= 11

WITH RECURSIVE
${slotted_readings},
${current_readings},
model_input AS (SELECT * FROM current_readings),
${hourly_models},
last_weeks AS (
    SELECT
        meter_id,
        read_hour,
        b0,
        b1,
        b2,
        b3,
        max(read_date) AS last_date,
        list(reading ORDER BY read_date)[-3:] AS last_readings,
        list(reading - activity ORDER BY read_date)[-7:] AS weather_effects
    FROM modelled_rows JOIN activities USING (meter_id, read_hour, n_rows)
    WHERE fit_status = 'ok' AND n_rows >= 30
    GROUP BY ALL
),
rolled AS (
    SELECT *, 0 AS days_ahead, last_readings AS loads FROM last_weeks
    UNION ALL
    SELECT * REPLACE (
        days_ahead + 1 AS days_ahead,
        list_append(
            loads,
            b0 + b1 * loads[-1] + b2 * loads[-2] + b3 * loads[-3] + weather_effects[days_ahead + 1]
        ) AS loads
    )
    FROM rolled
    WHERE days_ahead < 7
)
SELECT
    meter_id,
    read_hour,
    days_ahead,
    last_date + days_ahead AS forecast_date,
    loads[-1] AS forecast
FROM rolled
WHERE days_ahead > 0

-- The rows of `model_input` with their place in the group, their lags and their hinges.
history AS (
    SELECT
        dense_rank() OVER (ORDER BY meter_id, read_hour) AS model_no,
        meter_id,
        read_hour,
        read_date,
        reading,
        if(isfinite(temperature), temperature, NULL) AS t,
        row_number() OVER earlier AS row_no,
        lag(reading, 1) OVER earlier AS lag1,
        lag(reading, 2) OVER earlier AS lag2,
        lag(reading, 3) OVER earlier AS lag3,
        if(t > 20, t - 20, 0) AS cooling,
        if(t < 16, 16 - t, 0) AS heating,
        if(t < 5, 5 - t, 0) AS cold
    FROM model_input
    WINDOW earlier AS (
        PARTITION BY meter_id, read_hour ORDER BY read_date, reading, temperature NULLS LAST
    )
)

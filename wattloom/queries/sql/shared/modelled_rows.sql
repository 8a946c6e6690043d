-- Every row of the history with its model, and each group's intercept and activity.
modelled_rows AS (
    SELECT
        *,
        reading - b4 * cooling - b5 * heating - b6 * cold AS activity,
        b1 * lag1 + b2 * lag2 + b3 * lag3 + b4 * cooling + b5 * heating + b6 * cold AS explained
    FROM history JOIN models USING (model_no, meter_id, read_hour)
),
activities AS (
    SELECT
        meter_id,
        read_hour,
        count(*) AS n_rows,
        if(fit_status = 'ok', avg(reading - explained), fallback) AS b0,
        coalesce(avg(activity) FILTER (finite), 'NaN') AS mean_activity,
        coalesce(stddev_pop(activity) FILTER (finite), 'NaN') AS std_activity
    FROM modelled_rows SEMI JOIN fit_input USING (model_no, row_no)
    GROUP BY meter_id, read_hour, fit_status, fallback
)

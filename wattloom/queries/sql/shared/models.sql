-- One model per `model_no` of `fit_input`, by modified Gram-Schmidt: step k takes regressor k out
-- of the later regressors and the reading y, and the slopes r are then substituted back.
model_groups AS (
    SELECT
        model_no,
        meter_id,
        read_hour,
        count(*) AS n_rows,
        bool_and(isfinite(reading)) AS finite
    FROM fit_input
    GROUP BY ALL
),
step0 AS (
    SELECT
        model_no,
        lag1 - avg(lag1) OVER model AS z1,
        lag2 - avg(lag2) OVER model AS z2,
        lag3 - avg(lag3) OVER model AS z3,
        cooling - avg(cooling) OVER model AS z4,
        heating - avg(heating) OVER model AS z5,
        cold - avg(cold) OVER model AS z6,
        reading - avg(reading) OVER model AS y,
        var_pop(lag1) OVER model AS variance1,
        var_pop(lag2) OVER model AS variance2,
        var_pop(lag3) OVER model AS variance3,
        var_pop(cooling) OVER model AS variance4,
        var_pop(heating) OVER model AS variance5,
        var_pop(cold) OVER model AS variance6
    FROM fit_input JOIN model_groups USING (model_no)
    WHERE row_no > 3 AND n_rows >= 10 AND finite
    WINDOW model AS (PARTITION BY model_no)
),
step1 AS (
    SELECT * REPLACE (
        z2 - r12 * z1 AS z2,
        z3 - r13 * z1 AS z3,
        z4 - r14 * z1 AS z4,
        z5 - r15 * z1 AS z5,
        z6 - r16 * z1 AS z6,
        y - r1y * z1 AS y
    )
    FROM (
        SELECT
            *,
            sum(z2 * z1) OVER model / nullif(sum(z1 * z1) OVER model, 0) AS r12,
            sum(z3 * z1) OVER model / nullif(sum(z1 * z1) OVER model, 0) AS r13,
            sum(z4 * z1) OVER model / nullif(sum(z1 * z1) OVER model, 0) AS r14,
            sum(z5 * z1) OVER model / nullif(sum(z1 * z1) OVER model, 0) AS r15,
            sum(z6 * z1) OVER model / nullif(sum(z1 * z1) OVER model, 0) AS r16,
            sum(y * z1) OVER model / nullif(sum(z1 * z1) OVER model, 0) AS r1y
        FROM step0
        WINDOW model AS (PARTITION BY model_no)
    )
),
step2 AS (
    SELECT * REPLACE (
        z3 - r23 * z2 AS z3,
        z4 - r24 * z2 AS z4,
        z5 - r25 * z2 AS z5,
        z6 - r26 * z2 AS z6,
        y - r2y * z2 AS y
    )
    FROM (
        SELECT
            *,
            sum(z3 * z2) OVER model / nullif(sum(z2 * z2) OVER model, 0) AS r23,
            sum(z4 * z2) OVER model / nullif(sum(z2 * z2) OVER model, 0) AS r24,
            sum(z5 * z2) OVER model / nullif(sum(z2 * z2) OVER model, 0) AS r25,
            sum(z6 * z2) OVER model / nullif(sum(z2 * z2) OVER model, 0) AS r26,
            sum(y * z2) OVER model / nullif(sum(z2 * z2) OVER model, 0) AS r2y
        FROM step1
        WINDOW model AS (PARTITION BY model_no)
    )
),
step3 AS (
    SELECT * REPLACE (
        z4 - r34 * z3 AS z4,
        z5 - r35 * z3 AS z5,
        z6 - r36 * z3 AS z6,
        y - r3y * z3 AS y
    )
    FROM (
        SELECT
            *,
            sum(z4 * z3) OVER model / nullif(sum(z3 * z3) OVER model, 0) AS r34,
            sum(z5 * z3) OVER model / nullif(sum(z3 * z3) OVER model, 0) AS r35,
            sum(z6 * z3) OVER model / nullif(sum(z3 * z3) OVER model, 0) AS r36,
            sum(y * z3) OVER model / nullif(sum(z3 * z3) OVER model, 0) AS r3y
        FROM step2
        WINDOW model AS (PARTITION BY model_no)
    )
),
step4 AS (
    SELECT * REPLACE (
        z5 - r45 * z4 AS z5,
        z6 - r46 * z4 AS z6,
        y - r4y * z4 AS y
    )
    FROM (
        SELECT
            *,
            sum(z5 * z4) OVER model / nullif(sum(z4 * z4) OVER model, 0) AS r45,
            sum(z6 * z4) OVER model / nullif(sum(z4 * z4) OVER model, 0) AS r46,
            sum(y * z4) OVER model / nullif(sum(z4 * z4) OVER model, 0) AS r4y
        FROM step3
        WINDOW model AS (PARTITION BY model_no)
    )
),
step5 AS (
    SELECT * REPLACE (
        z6 - r56 * z5 AS z6,
        y - r5y * z5 AS y
    )
    FROM (
        SELECT
            *,
            sum(z6 * z5) OVER model / nullif(sum(z5 * z5) OVER model, 0) AS r56,
            sum(y * z5) OVER model / nullif(sum(z5 * z5) OVER model, 0) AS r5y
        FROM step4
        WINDOW model AS (PARTITION BY model_no)
    )
),
step6 AS (
    SELECT * REPLACE (
        y - r6y * z6 AS y
    )
    FROM (
        SELECT
            *,
            sum(y * z6) OVER model / nullif(sum(z6 * z6) OVER model, 0) AS r6y
        FROM step5
        WINDOW model AS (PARTITION BY model_no)
    )
),
slopes AS (
    SELECT
        model_no,
        r6y AS s6,
        r5y - r56 * s6 AS s5,
        r4y - r45 * s5 - r46 * s6 AS s4,
        r3y - r34 * s4 - r35 * s5 - r36 * s6 AS s3,
        r2y - r23 * s3 - r24 * s4 - r25 * s5 - r26 * s6 AS s2,
        r1y - r12 * s2 - r13 * s3 - r14 * s4 - r15 * s5 - r16 * s6 AS s1,
        sse,
        1 / norm4 + r45 ** 2 / norm5 + (r45 * r56 - r46) ** 2 / norm6 AS cooling_factor,
        1 / norm5 + r56 ** 2 / norm6 AS heating_factor,
        1 / norm6 AS cold_factor
    FROM (
        SELECT
            model_no,
            any_value(COLUMNS('^(r[1-6][1-6y])$')) AS '\1',
            sum(y * y) AS sse,
            sum(z4 * z4) AS norm4,
            sum(z5 * z5) AS norm5,
            sum(z6 * z6) AS norm6
        FROM step6
        GROUP BY model_no
        HAVING avg(z1 * z1 / nullif(variance1, 0)) > 1e-10
            AND avg(z2 * z2 / nullif(variance2, 0)) > 1e-10
            AND avg(z3 * z3 / nullif(variance3, 0)) > 1e-10
            AND avg(z4 * z4 / nullif(variance4, 0)) > 1e-10
            AND avg(z5 * z5 / nullif(variance5, 0)) > 1e-10
            AND avg(z6 * z6 / nullif(variance6, 0)) > 1e-10
    )
),
models AS (
    SELECT
        *,
        CASE
            WHEN n_rows < 10 THEN 'too_few'
            WHEN NOT finite THEN 'nan_input'
            WHEN sse IS NULL THEN 'singular'
            ELSE 'ok'
        END AS fit_status,
        if(fit_status = 'nan_input', 'NaN'::DOUBLE, 0) AS fallback,
        coalesce(s1, fallback) AS b1,
        coalesce(s2, fallback) AS b2,
        coalesce(s3, fallback) AS b3,
        coalesce(s4, fallback) AS b4,
        coalesce(s5, fallback) AS b5,
        coalesce(s6, fallback) AS b6
    FROM model_groups LEFT JOIN slopes USING (model_no)
)

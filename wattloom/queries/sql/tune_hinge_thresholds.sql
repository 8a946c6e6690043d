WITH
${slotted_readings},
${current_readings},
model_input AS (SELECT * FROM current_readings),
${history},
fit_input AS (
    SELECT * REPLACE (
        model_no * 9 + pair_no AS model_no,
        coalesce(greatest(0, t - [18, 20, 22][pair_no // 3 + 1]), 0) AS cooling,
        coalesce(greatest(0, [14, 16, 18][pair_no % 3 + 1] - t), 0) AS heating
    )
    FROM (SELECT *, unnest(range(9)) AS pair_no FROM history)
),
${models},
fitted AS (
    SELECT *, count(*) OVER (PARTITION BY meter_id, read_hour) = 9 AS common
    FROM models
    WHERE fit_status = 'ok'
)
SELECT
    [18, 20, 22][pair_no // 3 + 1] AS cool_above,
    [14, 16, 18][pair_no % 3 + 1] AS heat_below,
    count(model_no) AS n_fitted,
    count(*) FILTER (common) AS n_common,
    sqrt(sum(sse) FILTER (common) / sum(n_rows - 3) FILTER (common)) AS rmse
FROM range(9) AS pairs (pair_no) LEFT JOIN fitted ON pair_no = model_no % 9
GROUP BY pair_no

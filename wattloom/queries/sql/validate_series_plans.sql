WITH
${checked_plans}
SELECT series_id, status, if(status = 'ok', 24 * n_days::BIGINT, 0) AS expected_rows
FROM checked_plans

WITH
${slotted_readings},
${current_readings},
${parsed_series},
${both_origins}
SELECT
    origin,
    home_id,
    least(40, greatest(-1, floor(load / 0.25)))::INTEGER AS bin_no,
    count(*) AS n_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY origin, home_id) AS row_share
FROM both_origins
GROUP BY origin, home_id, bin_no

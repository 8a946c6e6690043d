WITH
${parsed_series},
hours AS (
    SELECT
        series_id,
        ts,
        count(*) AS n,
        count(DISTINCT (load, temperature)) AS n_values,
        count(*) FILTER (load < 0 OR isnan(load) OR isnan(temperature)) AS n_bad
    FROM parsed_series
    GROUP BY ALL
)
SELECT
    series_id,
    sum(n)::BIGINT AS n_rows,
    min(ts) AS first_ts,
    max(ts) AS last_ts,
    date_diff('hour', first_ts, last_ts) + 1 - count(*) AS n_missing,
    count(*) FILTER (n > 1) AS n_repeated,
    count(*) FILTER (n_values > 1) AS n_conflicting,
    sum(n_bad)::BIGINT AS n_bad_values,
    hour(first_ts) = 0 AND hour(last_ts) = 23 AND n_missing + n_repeated + n_bad_values = 0 AS sound
FROM hours
GROUP BY series_id

WITH
${parsed_series},
kept AS (
    SELECT series_id, ts, load AS raw_load, temperature
    FROM parsed_series
    QUALIFY line_id = max(line_id) OVER (PARTITION BY series_id, ts)
)
SELECT
    series_id,
    ts,
    raw_load,
    sum(raw_load) OVER (PARTITION BY series_id, ts::DATE) / 24 AS day_average,
    if(
        NOT isnan(day_average) AND raw_load > day_average,
        day_average + 1.5 * (raw_load - day_average),
        raw_load
    ) AS load,
    temperature
FROM kept

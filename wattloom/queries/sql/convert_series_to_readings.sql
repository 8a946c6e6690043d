WITH
${parsed_series}
SELECT
    series_id AS meter_id,
    ts::DATE AS read_date,
    hour(ts)::INTEGER AS read_hour,
    load AS reading,
    temperature
FROM parsed_series

WITH
${parsed_series}
SELECT
    series_id,
    count(*) AS n_rows,
    min(load) AS min_load,
    avg(load) AS mean_load,
    stddev_pop(load) AS std_load,
    min(temperature) FILTER (NOT isnan(temperature)) AS min_temperature,
    avg(temperature) FILTER (NOT isnan(temperature)) AS mean_temperature,
    stddev_pop(temperature) FILTER (NOT isnan(temperature)) AS std_temperature
FROM known_loads
GROUP BY series_id

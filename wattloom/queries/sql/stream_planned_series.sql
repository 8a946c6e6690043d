WITH
${planned_hours}
SELECT
    series_id,
    ts::DATE AS load_date,
    scenario_id,
    count(*) AS n_rows,
    sum(load) AS total_kwh,
    max(load) AS peak_load,
    avg(temperature) AS mean_temperature
FROM planned_hours
GROUP BY ALL

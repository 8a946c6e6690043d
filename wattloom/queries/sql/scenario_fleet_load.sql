WITH
${planned_hours}
SELECT
    scenario_id,
    ts,
    count(*) AS n_series,
    sum(load) AS total_load,
    max(load) AS max_load,
    sum(thermal) AS thermal_load,
    sum(load) - sum(raw) AS added_load
FROM planned_hours
GROUP BY ALL

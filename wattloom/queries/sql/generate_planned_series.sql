WITH
${planned_hours}
SELECT series_id, ts, scenario_id, load, temperature FROM planned_hours

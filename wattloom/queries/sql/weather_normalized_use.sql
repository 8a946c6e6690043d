WITH
${slotted_readings},
model_input AS (SELECT * FROM usable),
${hourly_models},
${file_traces},
whole_meters AS (
    SELECT *
    FROM models JOIN activities USING (meter_id, read_hour)
    QUALIFY count(*) OVER (PARTITION BY meter_id) = 24
)
SELECT
    meter_id,
    file_name,
    24 * avg(
        mean_activity
        + b4 * greatest(0, temperature - 20)
        + b5 * greatest(0, 16 - temperature)
        + b6 * greatest(0, 5 - temperature)
    ) AS daily_kwh
FROM whole_meters JOIN trace_steps ON read_hour = step % 24
WHERE complete
GROUP BY ALL

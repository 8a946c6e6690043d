WITH
${slotted_readings},
${current_readings}
SELECT
    meter_id,
    read_date,
    count(*)::INTEGER AS n_hours,
    sum(reading) AS total_kwh,
    total_kwh / 24 AS day_average,
    total_kwh / n_hours AS mean_load,
    min(reading) AS min_load,
    max(reading) AS peak_load,
    first(read_hour ORDER BY reading DESC, read_hour) AS peak_hour,
    if(day_average > 0.000001, peak_load / day_average, NULL) AS peak_to_average
FROM current_readings
GROUP BY meter_id, read_date

WITH
${slotted_readings},
${current_readings}
SELECT
    meter_id,
    read_date,
    read_hour,
    reading,
    avg(reading) OVER day AS day_average,
    if(reading > day_average, day_average + 2 * (reading - day_average), reading) AS load
FROM current_readings
WINDOW day AS (PARTITION BY meter_id, read_date)
QUALIFY count(*) OVER day = 24

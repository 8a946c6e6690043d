WITH
${slotted_readings},
${current_readings},
model_input AS (SELECT * FROM current_readings),
${hourly_models},
${station_hours},
holes AS (
    SELECT
        meter_id,
        read_hour,
        min(read_date) + unnest(range(max(read_date) - min(read_date)))::INTEGER AS read_date
    FROM current_readings
    GROUP BY meter_id, read_hour
    EXCEPT
    SELECT meter_id, read_hour, read_date FROM current_readings
)
SELECT
    meter_id,
    read_date,
    read_hour,
    temperature,
    mean_activity
        + b4 * if(temperature > 20, temperature - 20, 0)
        + b5 * if(temperature < 16, 16 - temperature, 0)
        + b6 * if(temperature < 5, 5 - temperature, 0) AS estimate
FROM holes
    JOIN models USING (meter_id, read_hour)
    JOIN activities USING (meter_id, read_hour)
    LEFT JOIN meters USING (meter_id)
    LEFT JOIN station_hours
        ON meters.station_id = station_hours.station_id AND ts = read_date + to_hours(read_hour)

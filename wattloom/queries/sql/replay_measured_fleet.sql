WITH
${slotted_readings},
${current_readings},
model_input AS (SELECT * FROM current_readings),
${hourly_models},
${station_traces},
weather AS (
    SELECT station_id, ts, temperature AS t, min(t) OVER (PARTITION BY station_id) AS lowest
    FROM station_traces
),
paired AS (
    SELECT
        weather.station_id,
        meter_id,
        read_date,
        reading,
        greatest(0, mean_activity) + least(0.2, greatest(0,
            0.15
            + '-0.0059'::FLOAT::DOUBLE * (least(t, 12) - lowest)
            + '0.0155'::FLOAT::DOUBLE * (least(greatest(t, 12), 20) - 12)
            + '0.2233'::FLOAT::DOUBLE * greatest(0, t - 20)
        )) AS load,
        sum(reading) OVER same_hour AS measured_hour,
        sum(load) OVER same_hour AS generated_hour
    FROM current_readings
        JOIN activities USING (meter_id, read_hour)
        JOIN meters USING (meter_id)
        JOIN weather ON meters.station_id = weather.station_id AND ts = read_date + to_hours(read_hour)
    WINDOW same_hour AS (PARTITION BY weather.station_id, ts)
)
SELECT
    station_id,
    read_date,
    count(*) AS n_rows,
    count(DISTINCT meter_id) AS n_meters,
    sum(reading) AS measured_kwh,
    sum(load) AS generated_kwh,
    max(measured_hour) AS measured_peak,
    max(generated_hour) AS generated_peak,
    sqrt(avg((load - reading) ** 2)) AS rmse
FROM paired
GROUP BY station_id, read_date

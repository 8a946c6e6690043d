WITH
${slotted_readings},
${station_hours}
SELECT
    meter_id,
    count(*) AS n_compared,
    avg(own.temperature - station.temperature) AS mean_offset,
    stddev_pop(own.temperature - station.temperature) AS std_offset
FROM slotted AS own
    JOIN meters USING (meter_id)
    JOIN station_hours AS station
        ON meters.station_id = station.station_id AND ts = read_date + to_hours(read_hour)
WHERE own.temperature IS NOT NULL
GROUP BY meter_id

WITH
${slotted_readings}
SELECT
    meter_id,
    read_hour,
    count(*) AS n_rows,
    avg(reading) AS mean_reading,
    stddev_pop(reading) AS std_reading,
    min(reading) AS min_reading,
    max(read_date) AS last_date
FROM usable
GROUP BY ALL

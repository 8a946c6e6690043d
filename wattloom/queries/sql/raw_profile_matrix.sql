WITH
${slotted_readings}
SELECT
    meter_id,
    count(*) AS n_rows,
    count(DISTINCT read_hour)::INTEGER AS n_hours,
    coalesce(avg(reading) FILTER (read_hour = 0), 0) AS h00,
    coalesce(avg(reading) FILTER (read_hour = 1), 0) AS h01,
    coalesce(avg(reading) FILTER (read_hour = 2), 0) AS h02,
    coalesce(avg(reading) FILTER (read_hour = 3), 0) AS h03,
    coalesce(avg(reading) FILTER (read_hour = 4), 0) AS h04,
    coalesce(avg(reading) FILTER (read_hour = 5), 0) AS h05,
    coalesce(avg(reading) FILTER (read_hour = 6), 0) AS h06,
    coalesce(avg(reading) FILTER (read_hour = 7), 0) AS h07,
    coalesce(avg(reading) FILTER (read_hour = 8), 0) AS h08,
    coalesce(avg(reading) FILTER (read_hour = 9), 0) AS h09,
    coalesce(avg(reading) FILTER (read_hour = 10), 0) AS h10,
    coalesce(avg(reading) FILTER (read_hour = 11), 0) AS h11,
    coalesce(avg(reading) FILTER (read_hour = 12), 0) AS h12,
    coalesce(avg(reading) FILTER (read_hour = 13), 0) AS h13,
    coalesce(avg(reading) FILTER (read_hour = 14), 0) AS h14,
    coalesce(avg(reading) FILTER (read_hour = 15), 0) AS h15,
    coalesce(avg(reading) FILTER (read_hour = 16), 0) AS h16,
    coalesce(avg(reading) FILTER (read_hour = 17), 0) AS h17,
    coalesce(avg(reading) FILTER (read_hour = 18), 0) AS h18,
    coalesce(avg(reading) FILTER (read_hour = 19), 0) AS h19,
    coalesce(avg(reading) FILTER (read_hour = 20), 0) AS h20,
    coalesce(avg(reading) FILTER (read_hour = 21), 0) AS h21,
    coalesce(avg(reading) FILTER (read_hour = 22), 0) AS h22,
    coalesce(avg(reading) FILTER (read_hour = 23), 0) AS h23
FROM usable
GROUP BY meter_id

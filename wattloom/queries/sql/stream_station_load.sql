WITH
arrivals AS (
    SELECT
        coalesce(station_id, -1) AS station_id,
        read_date + to_hours(read_hour) AS ts,
        received_at > ts + INTERVAL 48 HOUR AS late,
        reading
    FROM (SELECT DISTINCT * FROM meter_readings) LEFT JOIN meters USING (meter_id)
    WHERE read_date IS NOT NULL AND read_hour BETWEEN 0 AND 23 AND isfinite(reading)
)
SELECT
    station_id,
    ts,
    count(*) FILTER (NOT late) AS n_on_time,
    coalesce(sum(reading) FILTER (NOT late), 0) AS on_time_kwh,
    count(*) FILTER (late) AS n_late,
    coalesce(sum(reading) FILTER (late), 0) AS late_kwh
FROM arrivals
GROUP BY ALL

-- Measured and synthetic loads together, one per home and hour.
both_origins AS (
    SELECT
        'measured' AS origin,
        meter_id AS home_id,
        read_date + to_hours(read_hour) AS ts,
        reading AS load
    FROM current_readings
    UNION ALL
    SELECT 'synthetic', series_id, ts, load FROM known_loads
)

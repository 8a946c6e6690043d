WITH
${slotted_readings},
reports AS (
    SELECT station_id, observed_at, max(temperature) AS reported
    FROM weather_obs
    WHERE isfinite(temperature)
    GROUP BY ALL
),
located AS (
    SELECT slotted.*, station_id, read_date + to_hours(read_hour) AS ts
    FROM slotted LEFT JOIN meters USING (meter_id)
),
matched AS (
    SELECT located.*, if(observed_at >= ts - INTERVAL 3 HOUR, reported, NULL) AS recent
    FROM located ASOF LEFT JOIN reports
        ON located.station_id = reports.station_id AND ts >= observed_at
)
SELECT
    meter_id,
    read_date,
    read_hour,
    reading,
    coalesce(temperature, recent) AS temperature,
    CASE
        WHEN temperature IS NOT NULL THEN 'meter'
        WHEN recent IS NOT NULL THEN 'station'
        ELSE 'none'
    END AS origin
FROM matched

${station_hours},
calendar AS (
    SELECT
        station_id,
        min(ts)::DATE::TIMESTAMP AS origin,
        unnest(range(origin, (max(ts)::DATE + 1)::TIMESTAMP, INTERVAL 1 HOUR)) AS ts
    FROM station_hours
    GROUP BY station_id
),
-- Every hour of each station's days, interpolated where it has no report.
station_traces AS (
    SELECT
        calendar.station_id,
        date_diff('hour', origin, calendar.ts)::INTEGER AS step,
        calendar.ts,
        coalesce(
            earlier.temperature + (later.temperature - earlier.temperature)
                * date_diff('hour', earlier.ts, calendar.ts)
                / nullif(date_diff('hour', earlier.ts, later.ts), 0),
            earlier.temperature,
            later.temperature
        ) AS temperature,
        earlier.ts IS DISTINCT FROM calendar.ts AS filled
    FROM calendar
        ASOF LEFT JOIN station_hours AS earlier
            ON calendar.station_id = earlier.station_id AND calendar.ts >= earlier.ts
        ASOF LEFT JOIN station_hours AS later
            ON calendar.station_id = later.station_id AND calendar.ts <= later.ts
)

WITH
${slotted_readings},
present AS (
    SELECT meter_id, read_date + to_hours(read_hour) AS ts, max(reading) AS reading
    FROM usable
    GROUP BY ALL
)
SELECT
    meter_id,
    ts + INTERVAL 1 HOUR AS gap_start,
    lead(ts) OVER by_clock - INTERVAL 1 HOUR AS gap_end,
    date_diff('hour', gap_start, gap_end) + 1 AS n_hours,
    reading AS reading_before,
    lead(reading) OVER by_clock AS reading_after
FROM present
WINDOW by_clock AS (PARTITION BY meter_id ORDER BY ts)
QUALIFY n_hours > 0

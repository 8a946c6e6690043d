WITH
${slotted_readings},
slots AS (
    SELECT
        meter_id,
        read_date + to_hours(read_hour) AS ts,
        first(reading ORDER BY received_at DESC, reading DESC) AS kept,
        count(DISTINCT reading) AS n_values
    FROM usable
    GROUP BY ALL
),
runs AS (
    SELECT *, ts - to_hours(row_number() OVER (PARTITION BY meter_id, kept ORDER BY ts)) AS run
    FROM slots
)
SELECT
    meter_id,
    count(*) AS n_slots,
    n_slots / (date_diff('hour', min(ts), max(ts)) + 1) AS coverage,
    count(*) FILTER (n_values > 1) AS n_conflicts,
    count(*) FILTER (kept < 0) AS n_negative,
    max(run_length) AS longest_flat
FROM (SELECT *, count(*) OVER (PARTITION BY meter_id, kept, run) AS run_length FROM runs)
GROUP BY meter_id

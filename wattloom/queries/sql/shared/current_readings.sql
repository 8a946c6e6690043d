-- The usable row of each slot that was received last.
current_readings AS (
    SELECT *
    FROM usable
    QUALIFY row_number() OVER (
        PARTITION BY meter_id, read_date, read_hour
        ORDER BY received_at DESC, reading DESC, temperature DESC NULLS LAST
    ) = 1
)

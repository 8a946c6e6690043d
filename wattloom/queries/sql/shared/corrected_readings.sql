-- The current readings after each slot's last counting correction.
counting AS (
    SELECT * REPLACE (if(isfinite(temperature), temperature, NULL) AS temperature)
    FROM reading_corrections
    WHERE read_date IS NOT NULL
        AND read_hour BETWEEN 0 AND 23
        AND (change_kind = 'delete' OR change_kind = 'upsert' AND isfinite(reading))
),
applied AS (
    SELECT *
    FROM counting
    QUALIFY row_number() OVER (
        PARTITION BY meter_id, read_date, read_hour ORDER BY issued_at DESC, change_id DESC
    ) = 1
),
corrected_readings AS (
    SELECT meter_id, read_date, read_hour, reading, temperature, false AS corrected
    FROM current_readings ANTI JOIN applied USING (meter_id, read_date, read_hour)
    UNION ALL
    SELECT meter_id, read_date, read_hour, reading, temperature, true
    FROM applied
    WHERE change_kind = 'upsert'
)

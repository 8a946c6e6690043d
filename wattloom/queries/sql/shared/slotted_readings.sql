-- Feed rows that have a date and an hour; `usable` also have a finite reading.
slotted AS (
    SELECT * REPLACE (if(isfinite(temperature), temperature, NULL) AS temperature)
    FROM meter_readings
    WHERE read_date IS NOT NULL AND read_hour BETWEEN 0 AND 23
),
usable AS (SELECT * FROM slotted WHERE isfinite(reading))

WITH
${slotted_readings},
${current_readings},
whole_days AS (
    SELECT *, avg(reading) OVER day AS mean
    FROM current_readings
    WINDOW day AS (PARTITION BY meter_id, read_date)
    QUALIFY count(*) OVER day = 24
),
amplified AS (
    SELECT *, if(reading > mean, mean + (reading - mean) * ratio_percent / 100, reading) AS load
    FROM (SELECT *, unnest([100, 125, 150, 200, 300]) AS ratio_percent FROM whole_days)
),
homes AS (
    SELECT
        read_date,
        ratio_percent,
        meter_id,
        sum(load) AS kwh,
        max(load) AS peak,
        max(fleet_load) AS fleet_peak
    FROM (
        SELECT *, sum(load) OVER (PARTITION BY read_date, read_hour, ratio_percent) AS fleet_load
        FROM amplified
    )
    GROUP BY ALL
)
SELECT
    read_date,
    ratio_percent,
    count(*) AS n_meters,
    sum(kwh) AS total_kwh,
    max(fleet_peak) AS system_peak,
    sum(peak) AS sum_of_peaks
FROM homes
GROUP BY ALL

WITH
${slotted_readings},
${current_readings},
versions AS (SELECT meter_id, read_date, read_hour, count(*) AS n_versions FROM usable GROUP BY ALL)
SELECT * FROM current_readings JOIN versions USING (meter_id, read_date, read_hour)

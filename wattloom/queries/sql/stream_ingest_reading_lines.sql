WITH
${parsed_readings}
SELECT DISTINCT meter_id, read_date, read_hour, reading, temperature FROM accepted

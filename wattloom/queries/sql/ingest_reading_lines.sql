WITH
${parsed_readings}
SELECT line_id, reject_reason, meter_id, read_date, read_hour, reading, temperature FROM accepted
UNION ALL BY NAME
SELECT line_id, reject_reason FROM parsed_readings WHERE reject_reason IS NOT NULL

WITH
${station_traces}
SELECT * FROM station_traces

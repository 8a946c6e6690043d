WITH
${file_traces}
SELECT file_name, step, temperature, trace_length FROM trace_steps

${history},
fit_input AS (SELECT * FROM history),
${models},
${modelled_rows}

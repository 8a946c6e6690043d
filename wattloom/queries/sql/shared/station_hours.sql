-- The mean of each station's distinct finite reports in every clock hour.
station_hours AS (
    SELECT station_id, date_trunc('hour', observed_at) AS ts, avg(temperature) AS temperature
    FROM (SELECT DISTINCT * FROM weather_obs WHERE isfinite(temperature))
    GROUP BY ALL
)

-- Per normalised city, each field from its own newest non-null observation.
WITH n AS (
  SELECT CASE city WHEN 'München' THEN 'Munich' WHEN 'Frankfurt am Main' THEN 'Frankfurt'
                   WHEN 'Köln' THEN 'Cologne' ELSE city END AS city, *
         EXCLUDE (city)
  FROM fact_weather
)
SELECT city,
       arg_max(temperature_c, row(event_time, event_id)) AS temperature_c,
       arg_max(feels_like_c, row(event_time, event_id)) AS feels_like_c,
       arg_max(humidity_pct, row(event_time, event_id)) AS humidity_pct,
       arg_max(wind_speed_mps, row(event_time, event_id)) AS wind_speed_mps,
       arg_max(rain_1h_mm, row(event_time, event_id)) AS rain_1h_mm,
       arg_max(weather_main, row(event_time, event_id)) AS condition,
       arg_max(description, row(event_time, event_id)) AS description,
       arg_max(icon, row(event_time, event_id)) AS icon,
       max(event_time) AS observed_at
FROM n GROUP BY city

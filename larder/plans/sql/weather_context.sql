-- First 20 cities by name of the latest weather per city.
WITH n AS (
  SELECT CASE city WHEN 'München' THEN 'Munich' WHEN 'Frankfurt am Main' THEN 'Frankfurt'
                   WHEN 'Köln' THEN 'Cologne' ELSE city END AS city, *
         EXCLUDE (city)
  FROM fact_weather
), l AS (
  SELECT city,
         arg_max(temperature_c, row(event_time, event_id)) AS temperature_c,
         arg_max(humidity_pct, row(event_time, event_id)) AS humidity_pct,
         arg_max(wind_speed_mps, row(event_time, event_id)) AS wind_speed_mps,
         arg_max(rain_1h_mm, row(event_time, event_id)) AS rain_1h_mm,
         arg_max(weather_main, row(event_time, event_id)) AS condition,
         arg_max(description, row(event_time, event_id)) AS description,
         max(event_time) AS observed_at
  FROM n GROUP BY city
)
SELECT * FROM l ORDER BY city COLLATE "C" LIMIT 20

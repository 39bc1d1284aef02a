-- Display class of each city's latest condition.
WITH n AS (
  SELECT CASE city WHEN 'München' THEN 'Munich' WHEN 'Frankfurt am Main' THEN 'Frankfurt'
                   WHEN 'Köln' THEN 'Cologne' ELSE city END AS city, *
         EXCLUDE (city)
  FROM fact_weather
), l AS (
  SELECT city, arg_max(weather_main, row(event_time, event_id)) AS condition FROM n GROUP BY city
)
SELECT city, condition,
       CASE WHEN lower(condition) LIKE '%rain%' OR lower(condition) LIKE '%drizzle%' OR lower(condition) LIKE '%thunder%' THEN 'rain'
            WHEN lower(condition) LIKE '%snow%' THEN 'snow'
            WHEN lower(condition) LIKE '%cloud%' THEN 'cloud'
            WHEN lower(condition) LIKE '%clear%' THEN 'clear'
            ELSE 'other' END AS condition_class
FROM l

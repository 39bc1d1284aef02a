-- Daily units per store city beside that city's weather of the day.
WITH sm AS (
  SELECT legacy_store_id AS legacy, min(store_id) AS readable FROM dim_stores WHERE legacy_store_id IS NOT NULL GROUP BY 1
), s AS (SELECT store_id, first(city) AS city FROM dim_stores GROUP BY 1),
d AS (
  SELECT s.city, CAST(timezone('UTC', f.event_time) AS DATE) AS day, sum(f.quantity) AS units
  FROM fact_demand f LEFT JOIN sm ON f.store_id = sm.legacy
       JOIN s ON coalesce(sm.readable, f.store_id) = s.store_id
  GROUP BY 1, 2
), w AS (
  SELECT city, CAST(timezone('UTC', event_time) AS DATE) AS day, count(*) AS observations,
         avg(temperature_c) AS mean_temperature_c, sum(rain_1h_mm) AS rain_mm
  FROM (SELECT DISTINCT ON (event_id) * FROM fact_weather) GROUP BY 1, 2
)
SELECT d.city, d.day, d.units, coalesce(w.observations, 0) AS observations, w.mean_temperature_c,
       coalesce(w.rain_mm, 0.0) AS rain_mm
FROM d LEFT JOIN w ON d.city = w.city AND d.day = w.day

-- 168 hourly points ending at the hour of as_of; missing hours are 0.
WITH spine AS (
  SELECT TIMESTAMPTZ '2026-06-01 00:00:00+00' - (167 - i) * INTERVAL 1 HOUR AS hour
  FROM range(168) t(i)
), s AS (
  SELECT timezone('UTC', date_trunc('hour', timezone('UTC', event_time))) AS hour, sum(quantity) AS quantity
  FROM fact_demand
  WHERE event_time >= TIMESTAMPTZ '2026-06-01 00:00:00+00' - INTERVAL 7 DAY
    AND event_time <= TIMESTAMPTZ '2026-06-01 00:00:00+00'
  GROUP BY 1
)
SELECT spine.hour, coalesce(s.quantity, 0.0) AS quantity
FROM spine LEFT JOIN s ON spine.hour = s.hour ORDER BY spine.hour

-- Seven-day alerts per readable store, by severity and type.
WITH sm AS (
  SELECT legacy_store_id AS legacy, min(store_id) AS readable FROM dim_stores WHERE legacy_store_id IS NOT NULL GROUP BY 1
)
SELECT coalesce(sm.readable, a.store_id) AS store_id, count(*) AS alerts,
       count(*) FILTER (WHERE severity = 'high') AS high,
       count(*) FILTER (WHERE alert_type = 'stockout_risk') AS stockout_risk,
       count(*) FILTER (WHERE alert_type = 'demand_spike') AS demand_spike,
       count(*) FILTER (WHERE alert_type = 'fill_rate') AS fill_rate,
       count(*) FILTER (WHERE alert_type = 'supplier_delay') AS supplier_delay
FROM supply_alerts a LEFT JOIN sm ON a.store_id = sm.legacy
WHERE a.event_time > TIMESTAMPTZ '2026-06-01 00:00:00+00' - INTERVAL 7 DAY AND a.event_time <= TIMESTAMPTZ '2026-06-01 00:00:00+00' AND a.store_id <> ''
GROUP BY 1

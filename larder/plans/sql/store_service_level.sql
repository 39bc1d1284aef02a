-- Seven-day service level per readable store.
WITH sm AS (
  SELECT legacy_store_id AS legacy, min(store_id) AS readable FROM dim_stores WHERE legacy_store_id IS NOT NULL GROUP BY 1
), f AS (
  SELECT coalesce(sm.readable, d.store_id) AS store_id, d.* EXCLUDE (store_id)
  FROM fact_demand d LEFT JOIN sm ON d.store_id = sm.legacy WHERE event_time > TIMESTAMPTZ '2026-06-01 00:00:00+00' - INTERVAL 7 DAY AND event_time <= TIMESTAMPTZ '2026-06-01 00:00:00+00'
)
SELECT store_id, sum(CASE WHEN coalesce(requested_quantity, 0) > 0 THEN requested_quantity ELSE 0 END + CASE WHEN coalesce(requested_quantity, 0) = 0 THEN quantity ELSE 0 END) AS requested, sum(quantity) AS fulfilled, sum(coalesce(lost_sales_quantity, 0)) AS lost,
       sum(quantity) / greatest(sum(CASE WHEN coalesce(requested_quantity, 0) > 0 THEN requested_quantity ELSE 0 END + CASE WHEN coalesce(requested_quantity, 0) = 0 THEN quantity ELSE 0 END), 1) AS service_level
FROM f GROUP BY 1

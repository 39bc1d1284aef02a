-- Latest inventory row per stored (store, product) in the 7-day window, then ids mapped.
WITH w AS (
  SELECT * FROM fact_inventory
  WHERE event_time > TIMESTAMPTZ '2026-06-01 00:00:00+00' - INTERVAL 7 DAY
    AND event_time <= TIMESTAMPTZ '2026-06-01 00:00:00+00'
), g AS (
  SELECT store_id, product_id,
         arg_max({'q': quantity, 's': safety_stock, 'r': reorder_point, 'rec': recommended_order_quantity},
                 row(event_time, event_id)) AS l
  FROM w GROUP BY store_id, product_id
), sm AS (
  SELECT legacy_store_id AS legacy, min(store_id) AS readable FROM dim_stores
  WHERE legacy_store_id IS NOT NULL GROUP BY 1
), pm AS (
  SELECT legacy_product_id AS legacy, min(product_id) AS readable FROM dim_products
  WHERE legacy_product_id IS NOT NULL GROUP BY 1
)
SELECT coalesce(sm.readable, g.store_id) AS store_id,
       coalesce(pm.readable, g.product_id) AS product_id,
       l.q AS quantity, l.s AS safety_stock, l.r AS reorder_point,
       l.q < l.r AS low_stock,
       CASE WHEN l.q < l.r THEN greatest(coalesce(l.rec, 0.0), round(greatest(0.0, 70.0 - l.q), 2)) ELSE 0.0 END
         AS recommended_order_quantity
FROM g LEFT JOIN sm ON g.store_id = sm.legacy LEFT JOIN pm ON g.product_id = pm.legacy

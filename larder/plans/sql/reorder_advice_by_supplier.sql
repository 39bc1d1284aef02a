-- Low-stock latest pairs (readable ids) per catalog supplier.
WITH g AS (
  SELECT store_id, product_id,
         arg_max({'q': quantity, 's': safety_stock, 'r': reorder_point, 'rec': recommended_order_quantity},
                 row(event_time, event_id)) AS l
  FROM fact_inventory WHERE event_time > TIMESTAMPTZ '2026-06-01 00:00:00+00' - INTERVAL 7 DAY
    AND event_time <= TIMESTAMPTZ '2026-06-01 00:00:00+00'
  GROUP BY store_id, product_id
), sm AS (
  SELECT legacy_store_id AS legacy, min(store_id) AS readable FROM dim_stores
  WHERE legacy_store_id IS NOT NULL GROUP BY 1
), pm AS (
  SELECT legacy_product_id AS legacy, min(product_id) AS readable FROM dim_products
  WHERE legacy_product_id IS NOT NULL GROUP BY 1
), inv AS (
  SELECT coalesce(sm.readable, g.store_id) AS store_id, coalesce(pm.readable, g.product_id) AS product_id,
         greatest(coalesce(l.rec, 0.0), round(greatest(0.0, 70.0 - l.q), 2)) AS rec
  FROM g LEFT JOIN sm ON g.store_id = sm.legacy LEFT JOIN pm ON g.product_id = pm.legacy
  WHERE l.q < l.r
), cat AS (SELECT product_id, first(supplier_id) AS supplier_id FROM dim_products GROUP BY 1)
SELECT cat.supplier_id, count(*) AS pairs, count(DISTINCT inv.store_id) AS stores, sum(rec) AS units
FROM inv LEFT JOIN cat ON inv.product_id = cat.product_id GROUP BY 1

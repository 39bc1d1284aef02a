-- Fifteen lowest latest stocks among pairs below their reorder point.
WITH g AS (
  SELECT store_id, product_id,
         arg_max({'q': quantity, 's': safety_stock, 'r': reorder_point, 'rec': recommended_order_quantity},
                 row(event_time, event_id)) AS l
  FROM fact_inventory WHERE event_time > TIMESTAMPTZ '2026-06-01 00:00:00+00' - INTERVAL 7 DAY
    AND event_time <= TIMESTAMPTZ '2026-06-01 00:00:00+00'
  GROUP BY store_id, product_id
), r AS (
  SELECT CAST(row_number() OVER (ORDER BY l.q, store_id, product_id) AS INTEGER) AS rank, store_id, product_id,
         l.q AS quantity, l.s AS safety_stock,
         greatest(coalesce(l.rec, 0.0), round(greatest(0.0, 70.0 - l.q), 2)) AS recommended_order_quantity
  FROM g WHERE l.q < l.r QUALIFY rank <= 15
), sm AS (
  SELECT legacy_store_id AS legacy, min(store_id) AS readable FROM dim_stores
  WHERE legacy_store_id IS NOT NULL GROUP BY 1
), pm AS (
  SELECT legacy_product_id AS legacy, min(product_id) AS readable FROM dim_products
  WHERE legacy_product_id IS NOT NULL GROUP BY 1
)
SELECT rank, coalesce(sm.readable, r.store_id) AS store_id, coalesce(pm.readable, r.product_id) AS product_id,
       quantity, safety_stock, recommended_order_quantity
FROM r LEFT JOIN sm ON r.store_id = sm.legacy LEFT JOIN pm ON r.product_id = pm.legacy ORDER BY rank

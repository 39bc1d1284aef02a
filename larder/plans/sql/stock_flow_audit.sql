-- Stock counts beside the ones before them and what moved in between.
WITH p AS (SELECT legacy_product_id AS legacy, min(product_id) AS readable FROM dim_products WHERE legacy_product_id IS NOT NULL GROUP BY 1),
s AS (SELECT legacy_store_id AS legacy, min(store_id) AS readable FROM dim_stores WHERE legacy_store_id IS NOT NULL GROUP BY 1),
c AS (
  SELECT coalesce(s.readable, store_id) AS store_id, coalesce(p.readable, product_id) AS product_id, event_time, arg_max(quantity, event_id) AS quantity
  FROM fact_inventory LEFT JOIN s ON store_id = s.legacy LEFT JOIN p ON product_id = p.legacy GROUP BY 1, 2, 3
),
n AS (
  SELECT *, lag(event_time) OVER w AS previous_at, lag(quantity) OVER w AS previous_quantity
  FROM c WINDOW w AS (PARTITION BY store_id, product_id ORDER BY event_time)
),
f AS (
  SELECT DISTINCT event_id, event_time, store_id, product_id, delivered_quantity AS delivered, 0 AS sold, 0 AS wasted FROM fact_deliveries
  UNION ALL SELECT DISTINCT event_id, event_time, store_id, product_id, 0, quantity, 0 FROM fact_demand
  UNION ALL SELECT DISTINCT event_id, event_time, store_id, product_id, 0, 0, quantity FROM fact_waste
),
m AS (
  SELECT f.* REPLACE (coalesce(s.readable, store_id) AS store_id, coalesce(p.readable, product_id) AS product_id)
  FROM f LEFT JOIN s ON store_id = s.legacy LEFT JOIN p ON product_id = p.legacy
)
SELECT n.store_id, n.product_id, n.event_time AS counted_at, previous_at, previous_quantity, coalesce(sum(delivered), 0) AS delivered,
       coalesce(sum(sold), 0) AS sold, coalesce(sum(wasted), 0) AS wasted, n.quantity,
       round(n.quantity - (previous_quantity + coalesce(sum(delivered), 0) - coalesce(sum(sold), 0) - coalesce(sum(wasted), 0)), 2) AS unexplained
FROM n LEFT JOIN m ON m.store_id = n.store_id AND m.product_id = n.product_id AND m.event_time > previous_at AND m.event_time <= n.event_time
WHERE previous_at IS NOT NULL GROUP BY n.store_id, n.product_id, n.event_time, previous_at, previous_quantity, n.quantity

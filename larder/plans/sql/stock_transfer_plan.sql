-- Transfers between stores of a region: largest surplus to largest need first.
WITH p AS (SELECT legacy_product_id AS legacy, min(product_id) AS readable FROM dim_products WHERE legacy_product_id IS NOT NULL GROUP BY 1),
s AS (SELECT legacy_store_id AS legacy, min(store_id) AS readable FROM dim_stores WHERE legacy_store_id IS NOT NULL GROUP BY 1),
i AS (
  SELECT coalesce(s.readable, store_id) AS store_id, coalesce(p.readable, product_id) AS product_id,
         arg_max(quantity, row(event_time, event_id)) AS quantity, arg_max(reorder_point, row(event_time, event_id)) AS reorder_point
  FROM fact_inventory LEFT JOIN s ON store_id = s.legacy LEFT JOIN p ON product_id = p.legacy
  WHERE event_time > TIMESTAMPTZ '2026-06-01 00:00:00+00' - INTERVAL 7 DAY AND event_time <= TIMESTAMPTZ '2026-06-01 00:00:00+00'
  GROUP BY 1, 2
),
r AS (SELECT i.*, region FROM i JOIN (SELECT DISTINCT store_id, region FROM dim_stores) USING (store_id)),
n AS (
  SELECT region, product_id, store_id, 70 - quantity AS size, sum(70 - quantity) OVER (PARTITION BY region, product_id ORDER BY quantity, store_id) AS until
  FROM r WHERE quantity < reorder_point AND quantity < 70
),
g AS (
  SELECT region, product_id, store_id, quantity - 70 AS size, sum(quantity - 70) OVER (PARTITION BY region, product_id ORDER BY quantity DESC, store_id) AS until
  FROM r WHERE quantity > 70
),
u AS (
  SELECT region, product_id, g.store_id AS from_store_id, n.store_id AS to_store_id,
         least(g.until, n.until) - greatest(g.until - g.size, n.until - n.size) AS units
  FROM g JOIN n USING (region, product_id)
)
SELECT * FROM u WHERE units >= 0.005

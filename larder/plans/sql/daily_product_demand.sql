-- Units per UTC day and stored product over seven days, product ids mapped afterwards.
WITH g AS (
  SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, product_id, sum(quantity) AS quantity
  FROM fact_demand
  WHERE event_time > TIMESTAMPTZ '2026-06-01 00:00:00+00' - INTERVAL 7 DAY
    AND event_time <= TIMESTAMPTZ '2026-06-01 00:00:00+00'
  GROUP BY 1, 2
), pm AS (
  SELECT legacy_product_id AS legacy, min(product_id) AS readable FROM dim_products
  WHERE legacy_product_id IS NOT NULL GROUP BY 1
)
SELECT g.day, coalesce(pm.readable, g.product_id) AS product_id, g.quantity
FROM g LEFT JOIN pm ON g.product_id = pm.legacy

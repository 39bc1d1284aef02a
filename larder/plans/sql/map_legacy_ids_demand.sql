-- Demand facts with legacy store and product ids replaced by readable ids.
WITH sm AS (
  SELECT legacy_store_id AS legacy, min(store_id) AS readable FROM dim_stores WHERE legacy_store_id IS NOT NULL GROUP BY 1
), pm AS (
  SELECT legacy_product_id AS legacy, min(product_id) AS readable FROM dim_products WHERE legacy_product_id IS NOT NULL GROUP BY 1
)
SELECT f.event_id, f.event_time, coalesce(sm.readable, f.store_id) AS store_id,
       coalesce(pm.readable, f.product_id) AS product_id, f.quantity, f.requested_quantity,
       f.lost_sales_quantity, f.promotion
FROM fact_demand f LEFT JOIN sm ON f.store_id = sm.legacy LEFT JOIN pm ON f.product_id = pm.legacy

-- Daily demanded, fulfilled and lost units by category and city (ids mapped, then matched).
WITH sm AS (
  SELECT legacy_store_id AS legacy, min(store_id) AS readable FROM dim_stores WHERE legacy_store_id IS NOT NULL GROUP BY 1
), pm AS (
  SELECT legacy_product_id AS legacy, min(product_id) AS readable FROM dim_products WHERE legacy_product_id IS NOT NULL GROUP BY 1
), f AS (
  SELECT coalesce(sm.readable, d.store_id) AS store_id, coalesce(pm.readable, d.product_id) AS product_id, d.*
         EXCLUDE (store_id, product_id)
  FROM fact_demand d LEFT JOIN sm ON d.store_id = sm.legacy LEFT JOIN pm ON d.product_id = pm.legacy
), p AS (SELECT product_id, first(category) AS category FROM dim_products GROUP BY 1),
   s AS (SELECT store_id, first(city) AS city FROM dim_stores GROUP BY 1)
SELECT CAST(timezone('UTC', f.event_time) AS DATE) AS day, p.category, s.city,
       sum(quantity) AS fulfilled,
       sum(CASE WHEN coalesce(requested_quantity, 0) = 0 THEN quantity ELSE requested_quantity END) AS requested,
       sum(coalesce(lost_sales_quantity, 0)) AS lost
FROM f LEFT JOIN p ON f.product_id = p.product_id LEFT JOIN s ON f.store_id = s.store_id
GROUP BY 1, 2, 3

-- Weekly (Monday) lost sales and service level per readable product.
WITH pm AS (
  SELECT legacy_product_id AS legacy, min(product_id) AS readable FROM dim_products WHERE legacy_product_id IS NOT NULL GROUP BY 1
), f AS (
  SELECT coalesce(pm.readable, d.product_id) AS product_id, d.* EXCLUDE (product_id),
         CAST(timezone('UTC', d.event_time) AS DATE) AS day
  FROM fact_demand d LEFT JOIN pm ON d.product_id = pm.legacy
)
SELECT product_id, CAST(day - CAST(isodow(day) - 1 AS INTEGER) AS DATE) AS week, sum(CASE WHEN coalesce(requested_quantity, 0) > 0 THEN requested_quantity ELSE 0 END + CASE WHEN coalesce(requested_quantity, 0) = 0 THEN quantity ELSE 0 END) AS requested, sum(quantity) AS fulfilled,
       sum(coalesce(lost_sales_quantity, 0)) AS lost, sum(quantity) / greatest(sum(CASE WHEN coalesce(requested_quantity, 0) > 0 THEN requested_quantity ELSE 0 END + CASE WHEN coalesce(requested_quantity, 0) = 0 THEN quantity ELSE 0 END), 1) AS service_level
FROM f GROUP BY 1, 2

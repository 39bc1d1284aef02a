-- Lost sales beside the last stock observation of the same store and product.
WITH p AS (SELECT legacy_product_id AS legacy, min(product_id) AS readable FROM dim_products WHERE legacy_product_id IS NOT NULL GROUP BY 1),
s AS (SELECT legacy_store_id AS legacy, min(store_id) AS readable FROM dim_stores WHERE legacy_store_id IS NOT NULL GROUP BY 1),
d AS (
  SELECT DISTINCT ON (event_id) event_id, event_time, lost_sales_quantity,
         coalesce(s.readable, store_id) AS store_id, coalesce(p.readable, product_id) AS product_id
  FROM fact_demand LEFT JOIN s ON store_id = s.legacy LEFT JOIN p ON product_id = p.legacy WHERE lost_sales_quantity > 0
),
i AS (
  SELECT event_id, event_time, quantity, reorder_point,
         coalesce(s.readable, store_id) AS store_id, coalesce(p.readable, product_id) AS product_id
  FROM fact_inventory LEFT JOIN s ON store_id = s.legacy LEFT JOIN p ON product_id = p.legacy
),
m AS (
  SELECT d.event_id, any_value(d.product_id) AS product_id, any_value(d.store_id) AS store_id, any_value(d.event_time) AS event_time,
         any_value(lost_sales_quantity) AS lost,
         arg_max({'t': i.event_time, 'q': quantity, 'r': reorder_point}, row(i.event_time, i.event_id)) FILTER (i.event_id IS NOT NULL) AS o
  FROM d LEFT JOIN i ON d.store_id = i.store_id AND d.product_id = i.product_id AND i.event_time <= d.event_time GROUP BY 1
)
SELECT product_id,
       CASE WHEN o IS NULL THEN 'unknown' WHEN o.q <= 0 THEN 'empty' WHEN o.q < o.r THEN 'low' ELSE 'in_stock' END AS stock_state,
       count(*) AS events, count(DISTINCT store_id) AS stores, sum(lost) AS lost_units,
       avg((epoch_us(event_time) - epoch_us(o.t)) / 3.6e9) AS mean_age_hours
FROM m GROUP BY 1, 2

-- Waste events, units and cost by category and normalised reason.
WITH pm AS (
  SELECT legacy_product_id AS legacy, min(product_id) AS readable FROM dim_products WHERE legacy_product_id IS NOT NULL GROUP BY 1
), w AS (SELECT DISTINCT ON (event_id) * FROM fact_waste),
f AS (SELECT coalesce(pm.readable, w.product_id) AS product_id, w.* EXCLUDE (product_id)
      FROM w LEFT JOIN pm ON w.product_id = pm.legacy),
p AS (SELECT product_id, first(category) AS category FROM dim_products GROUP BY 1)
SELECT p.category, lower(trim(reason, E' \t\n\r\x0B\x0C')) AS reason, count(*) AS events, sum(quantity) AS units,
       sum(quantity * unit_cost) AS cost
FROM f LEFT JOIN p ON f.product_id = p.product_id GROUP BY 1, 2

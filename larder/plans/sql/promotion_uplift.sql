-- Units per demand event with and without promotion, per category.
WITH pm AS (
  SELECT legacy_product_id AS legacy, min(product_id) AS readable FROM dim_products WHERE legacy_product_id IS NOT NULL GROUP BY 1
), f AS (
  SELECT coalesce(pm.readable, d.product_id) AS product_id, d.quantity, d.promotion
  FROM fact_demand d LEFT JOIN pm ON d.product_id = pm.legacy WHERE d.promotion IS NOT NULL
), p AS (SELECT product_id, first(category) AS category FROM dim_products GROUP BY 1),
g AS (
  SELECT p.category, count(*) FILTER (WHERE promotion = 1) AS promo_events,
         count(*) FILTER (WHERE promotion = 0) AS base_events,
         avg(quantity) FILTER (WHERE promotion = 1) AS promo_units_avg,
         avg(quantity) FILTER (WHERE promotion = 0) AS base_units_avg
  FROM f LEFT JOIN p ON f.product_id = p.product_id GROUP BY 1
)
SELECT *, CASE WHEN base_units_avg <> 0 THEN promo_units_avg / base_units_avg - 1 END AS uplift FROM g

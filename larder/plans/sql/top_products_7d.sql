-- Ten products with most units in seven days.
WITH g AS (
  SELECT product_id, round(sum(quantity), 2) AS units_7d FROM fact_demand WHERE event_time > TIMESTAMPTZ '2026-06-01 00:00:00+00' - INTERVAL 7 DAY
    AND event_time <= TIMESTAMPTZ '2026-06-01 00:00:00+00' GROUP BY 1
), r AS (
  SELECT CAST(row_number() OVER (ORDER BY units_7d DESC, product_id) AS INTEGER) AS rank, * FROM g QUALIFY rank <= 10
), pm AS (
  SELECT legacy_product_id AS legacy, min(product_id) AS readable FROM dim_products
  WHERE legacy_product_id IS NOT NULL GROUP BY 1
)
SELECT rank, coalesce(pm.readable, r.product_id) AS product_id, units_7d
FROM r LEFT JOIN pm ON r.product_id = pm.legacy ORDER BY rank

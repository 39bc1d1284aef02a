-- Reorder points and target stocks from 30 days of demand and the supplier's lead time.
WITH p AS (SELECT legacy_product_id AS legacy, min(product_id) AS readable FROM dim_products WHERE legacy_product_id IS NOT NULL GROUP BY 1),
s AS (SELECT legacy_store_id AS legacy, min(store_id) AS readable FROM dim_stores WHERE legacy_store_id IS NOT NULL GROUP BY 1),
f AS (
  SELECT DISTINCT ON (event_id) coalesce(s.readable, store_id) AS store_id, coalesce(p.readable, product_id) AS product_id,
         floor(epoch_us(TIMESTAMPTZ '2026-06-01 00:00:00+00') / 86400e6 - epoch_us(event_time) / 86400e6) AS days_ago,
         CASE WHEN requested_quantity > 0 THEN requested_quantity ELSE quantity END AS wanted
  FROM fact_demand LEFT JOIN s ON store_id = s.legacy LEFT JOIN p ON product_id = p.legacy
  WHERE event_time > TIMESTAMPTZ '2026-06-01 00:00:00+00' - INTERVAL 30 DAY AND event_time <= TIMESTAMPTZ '2026-06-01 00:00:00+00'
),
g AS (SELECT DISTINCT store_id, product_id, unnest(range(30)) AS days_ago FROM f),
d AS (SELECT store_id, product_id, days_ago, coalesce(sum(wanted), 0) AS units FROM g LEFT JOIN f USING (store_id, product_id, days_ago) GROUP BY ALL),
e AS (SELECT store_id, product_id, avg(units) AS mean_demand, stddev_pop(units) AS stddev_demand FROM d GROUP BY ALL),
i AS (
  SELECT coalesce(s.readable, store_id) AS store_id, coalesce(p.readable, product_id) AS product_id,
         arg_max(reorder_point, row(event_time, event_id)) AS current_reorder_point
  FROM fact_inventory LEFT JOIN s ON store_id = s.legacy LEFT JOIN p ON product_id = p.legacy
  WHERE event_time <= TIMESTAMPTZ '2026-06-01 00:00:00+00' GROUP BY 1, 2
),
l AS (SELECT DISTINCT product_id, lead_time_days FROM dim_products LEFT JOIN dim_suppliers USING (supplier_id))
SELECT store_id, product_id, mean_demand, stddev_demand, lead_time_days, 1.645 * stddev_demand * sqrt(lead_time_days) AS safety_stock,
       mean_demand * lead_time_days + 1.645 * stddev_demand * sqrt(lead_time_days) AS reorder_point,
       mean_demand * (lead_time_days + 7) + 1.645 * stddev_demand * sqrt(lead_time_days) AS target_stock, current_reorder_point
FROM e LEFT JOIN l USING (product_id) LEFT JOIN i USING (store_id, product_id)

-- Days that stock lasts at recent demand, beside the supplier's lead time.
WITH p AS (SELECT legacy_product_id AS legacy, min(product_id) AS readable FROM dim_products WHERE legacy_product_id IS NOT NULL GROUP BY 1),
s AS (SELECT legacy_store_id AS legacy, min(store_id) AS readable FROM dim_stores WHERE legacy_store_id IS NOT NULL GROUP BY 1),
i AS (
  SELECT coalesce(s.readable, store_id) AS store_id, coalesce(p.readable, product_id) AS product_id,
         arg_max(quantity, row(event_time, event_id)) AS quantity
  FROM fact_inventory LEFT JOIN s ON store_id = s.legacy LEFT JOIN p ON product_id = p.legacy
  WHERE event_time > TIMESTAMPTZ '2026-06-01 00:00:00+00' - INTERVAL 7 DAY AND event_time <= TIMESTAMPTZ '2026-06-01 00:00:00+00'
  GROUP BY 1, 2
),
f AS (
  SELECT DISTINCT ON (event_id) coalesce(s.readable, store_id) AS store_id, coalesce(p.readable, product_id) AS product_id,
         CASE WHEN requested_quantity > 0 THEN requested_quantity ELSE quantity END AS wanted
  FROM fact_demand LEFT JOIN s ON store_id = s.legacy LEFT JOIN p ON product_id = p.legacy
  WHERE event_time > TIMESTAMPTZ '2026-06-01 00:00:00+00' - INTERVAL 30 DAY AND event_time <= TIMESTAMPTZ '2026-06-01 00:00:00+00'
),
d AS (SELECT store_id, product_id, sum(wanted) / 30 AS daily FROM f GROUP BY 1, 2),
l AS (
  SELECT DISTINCT product_id, lead_time_days FROM dim_products LEFT JOIN dim_suppliers USING (supplier_id)
)
SELECT store_id, product_id, quantity, coalesce(daily, 0) AS daily_demand,
       CASE WHEN coalesce(daily, 0) <> 0 THEN quantity / daily END AS cover_days, lead_time_days,
       coalesce(CASE WHEN coalesce(daily, 0) <> 0 THEN quantity / daily END < lead_time_days, false) AS at_risk
FROM i LEFT JOIN d USING (store_id, product_id) LEFT JOIN l USING (product_id)

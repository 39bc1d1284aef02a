-- Seasonal-naive comparisons, MAE and WAPE per product over 35 days (unrounded).
WITH d AS (
  SELECT product_id, store_id, CAST(timezone('UTC', event_time) AS DATE) AS day, sum(quantity) AS q
  FROM fact_demand WHERE event_time > TIMESTAMPTZ '2026-06-01 00:00:00+00' - INTERVAL 35 DAY AND event_time <= TIMESTAMPTZ '2026-06-01 00:00:00+00' GROUP BY 1, 2, 3
), c AS (
  SELECT a.product_id, a.q, abs(a.q - b.q) AS err, b.q IS NOT NULL AS hit
  FROM d a LEFT JOIN d b ON a.product_id = b.product_id AND a.store_id = b.store_id AND b.day = a.day - 7
)
SELECT product_id, count(*) FILTER (WHERE hit) AS comparisons,
       coalesce(sum(err), 0) / greatest(count(*) FILTER (WHERE hit), 1) AS mae_units,
       coalesce(sum(err), 0) / greatest(coalesce(sum(q) FILTER (WHERE hit), 0), 1) AS wape
FROM c GROUP BY 1

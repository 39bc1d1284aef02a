-- Seasonal-naive backtest over 35 days: value vs the same series 7 calendar days earlier.
WITH d AS (
  SELECT product_id, store_id, CAST(timezone('UTC', event_time) AS DATE) AS day, sum(quantity) AS q
  FROM fact_demand WHERE event_time > TIMESTAMPTZ '2026-06-01 00:00:00+00' - INTERVAL 35 DAY AND event_time <= TIMESTAMPTZ '2026-06-01 00:00:00+00' GROUP BY 1, 2, 3
), c AS (
  SELECT a.q, abs(a.q - b.q) AS err
  FROM d a JOIN d b ON a.product_id = b.product_id AND a.store_id = b.store_id AND b.day = a.day - 7
)
SELECT 'seasonal naive · same weekday last week' AS method, count(*) AS comparisons,
       round(coalesce(sum(err), 0) / greatest(count(*), 1), 2) AS mae_units,
       round(coalesce(sum(err), 0) / greatest(coalesce(sum(q), 0), 1), 4) AS wape,
       CASE WHEN count(*) > 0 THEN 'ready' ELSE 'warming_up' END AS status
FROM c

-- Mean of the latest seven observed daily sums per series in 30 days.
WITH d AS (
  SELECT product_id, store_id, CAST(timezone('UTC', event_time) AS DATE) AS day, sum(quantity) AS q
  FROM fact_demand WHERE event_time > TIMESTAMPTZ '2026-06-01 00:00:00+00' - INTERVAL 30 DAY AND event_time <= TIMESTAMPTZ '2026-06-01 00:00:00+00' GROUP BY 1, 2, 3
), r AS (
  SELECT *, row_number() OVER (PARTITION BY product_id, store_id ORDER BY day DESC) AS k FROM d
)
SELECT product_id, store_id, avg(q) AS predicted_demand FROM r WHERE k <= 7 GROUP BY 1, 2

-- Lag and rolling features per daily product-store series (rows, not calendar days).
WITH d AS (
  SELECT product_id, store_id, CAST(timezone('UTC', event_time) AS DATE) AS day, sum(quantity) AS quantity
  FROM fact_demand GROUP BY 1, 2, 3
)
SELECT product_id, store_id, day, quantity,
       lag(quantity, 1) OVER w AS demand_lag_1,
       lag(quantity, 7) OVER w AS demand_lag_7,
       avg(quantity) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rolling_demand_7,
       CAST(isodow(day) - 1 AS INTEGER) AS day_of_week
FROM d WINDOW w AS (PARTITION BY product_id, store_id ORDER BY day)

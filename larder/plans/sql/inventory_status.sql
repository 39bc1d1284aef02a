-- Pairs, pairs under their reorder point and stockout rate of the latest state.
WITH g AS (
  SELECT store_id, product_id,
         arg_max({'q': quantity, 's': safety_stock, 'r': reorder_point, 'rec': recommended_order_quantity},
                 row(event_time, event_id)) AS l
  FROM fact_inventory WHERE event_time > TIMESTAMPTZ '2026-06-01 00:00:00+00' - INTERVAL 7 DAY
    AND event_time <= TIMESTAMPTZ '2026-06-01 00:00:00+00'
  GROUP BY store_id, product_id
)
SELECT count(*) AS total, count(*) FILTER (WHERE l.q < l.r) AS low_stock,
       round(count(*) FILTER (WHERE l.q <= 0) / greatest(count(*), 1), 4) AS stockout_rate
FROM g

-- Products by order value, classed by the share of the total that ranks before them.
WITH p AS (SELECT legacy_product_id AS legacy, min(product_id) AS readable FROM dim_products WHERE legacy_product_id IS NOT NULL GROUP BY 1),
o AS (SELECT DISTINCT ON (event_id) * FROM fact_orders),
v AS (
  SELECT coalesce(p.readable, o.product_id) AS product_id, count(*) AS orders, sum(quantity * o.unit_price) AS value
  FROM o LEFT JOIN p ON o.product_id = p.legacy GROUP BY 1
),
s AS (SELECT *, CASE WHEN sum(value) OVER () = 0 THEN 0 ELSE value / sum(value) OVER () END AS share FROM v),
r AS (
  SELECT *, row_number() OVER w AS rank, sum(share) OVER (w ROWS UNBOUNDED PRECEDING) AS cumulative_share
  FROM s WINDOW w AS (ORDER BY value DESC, product_id)
)
SELECT product_id, orders, value, rank, share, cumulative_share,
       CASE WHEN coalesce(lag(cumulative_share) OVER (ORDER BY rank), 0) < 0.8 THEN 'A'
            WHEN lag(cumulative_share) OVER (ORDER BY rank) < 0.95 THEN 'B' ELSE 'C' END AS class
FROM r

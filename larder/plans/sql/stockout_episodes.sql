-- Runs of consecutive zero-stock observations per stored (store, product).
WITH i AS (SELECT DISTINCT ON (event_id) * FROM fact_inventory),
m AS (
  SELECT store_id, product_id, event_time, event_id, quantity = 0 AS zero,
         sum(CASE WHEN quantity <> 0 THEN 1 ELSE 0 END) OVER w AS run,
         lead(event_time) OVER w AS next_time
  FROM i WINDOW w AS (PARTITION BY store_id, product_id ORDER BY event_time, event_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT store_id, product_id, arg_min(event_time, row(event_time, event_id)) AS started_at,
       arg_max(event_time, row(event_time, event_id)) AS ended_at, count(*) AS observations,
       arg_max({'t': next_time}, row(event_time, event_id)).t AS recovered_at
FROM m WHERE zero GROUP BY store_id, product_id, run

-- Ten suppliers with the highest rounded delayed share.
WITH g AS (
  SELECT supplier_id, count(*) AS deliveries,
         round(avg(CASE WHEN ordered_quantity <> 0 THEN delivered_quantity / ordered_quantity END), 3) AS fill_rate,
         round(count(*) FILTER (WHERE status = 'delayed') / count(*), 3) AS delay_rate
  FROM fact_deliveries GROUP BY 1
), r AS (
  SELECT CAST(row_number() OVER (ORDER BY delay_rate DESC, supplier_id) AS INTEGER) AS rank, *
  FROM g QUALIFY rank <= 10
), sm AS (
  SELECT legacy_supplier_id AS legacy, min(supplier_id) AS readable FROM dim_suppliers
  WHERE legacy_supplier_id IS NOT NULL GROUP BY 1
)
SELECT rank, coalesce(sm.readable, r.supplier_id) AS supplier_id, deliveries, fill_rate, delay_rate
FROM r LEFT JOIN sm ON r.supplier_id = sm.legacy ORDER BY rank

-- Per stored supplier over all deliveries, ids mapped afterwards.
WITH g AS (
  SELECT supplier_id, count(*) AS deliveries,
         avg(CASE WHEN ordered_quantity <> 0 THEN delivered_quantity / ordered_quantity END) AS avg_fill_rate,
         count(*) FILTER (WHERE status = 'delayed') / count(*) AS delay_rate
  FROM fact_deliveries GROUP BY 1
), sm AS (
  SELECT legacy_supplier_id AS legacy, min(supplier_id) AS readable FROM dim_suppliers
  WHERE legacy_supplier_id IS NOT NULL GROUP BY 1
)
SELECT coalesce(sm.readable, g.supplier_id) AS supplier_id, deliveries, avg_fill_rate, delay_rate
FROM g LEFT JOIN sm ON g.supplier_id = sm.legacy

-- The newest alert, looked up by its id in upper case.
WITH r AS (
  SELECT * FROM supply_alerts
  WHERE lower(alert_id) = lower((SELECT upper(alert_id) FROM supply_alerts ORDER BY event_time DESC, alert_id LIMIT 1))
  LIMIT 1
), sm AS (
  SELECT legacy_store_id AS legacy, min(store_id) AS readable FROM dim_stores
  WHERE legacy_store_id IS NOT NULL GROUP BY 1
), pm AS (
  SELECT legacy_product_id AS legacy, min(product_id) AS readable FROM dim_products
  WHERE legacy_product_id IS NOT NULL GROUP BY 1
), su AS (
  SELECT legacy_supplier_id AS legacy, min(supplier_id) AS readable FROM dim_suppliers
  WHERE legacy_supplier_id IS NOT NULL GROUP BY 1
)
SELECT alert_id, event_time, alert_type AS type, severity,
       coalesce(sm.readable, r.store_id) AS store_id, coalesce(pm.readable, r.product_id) AS product_id,
       coalesce(su.readable, r.supplier_id) AS supplier_id, message
FROM r LEFT JOIN sm ON r.store_id = sm.legacy LEFT JOIN pm ON r.product_id = pm.legacy
       LEFT JOIN su ON r.supplier_id = su.legacy

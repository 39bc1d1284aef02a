-- Legacy id to readable id across the three catalogs.
SELECT legacy_id, min(readable_id) AS readable_id, min(kind) AS kind FROM (
  SELECT legacy_store_id AS legacy_id, store_id AS readable_id, 'store' AS kind FROM dim_stores WHERE legacy_store_id IS NOT NULL
  UNION ALL
  SELECT legacy_product_id, product_id, 'product' FROM dim_products WHERE legacy_product_id IS NOT NULL
  UNION ALL
  SELECT legacy_supplier_id, supplier_id, 'supplier' FROM dim_suppliers WHERE legacy_supplier_id IS NOT NULL
) GROUP BY legacy_id

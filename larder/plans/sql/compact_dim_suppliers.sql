-- One catalog row per supplier id.
SELECT DISTINCT ON (supplier_id) * FROM dim_suppliers

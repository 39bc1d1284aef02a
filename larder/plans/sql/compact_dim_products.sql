-- One catalog row per product id.
SELECT DISTINCT ON (product_id) * FROM dim_products

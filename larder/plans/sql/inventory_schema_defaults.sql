-- Inventory facts with the later-added recommended quantity defaulted.
SELECT * REPLACE (coalesce(recommended_order_quantity, 0.0) AS recommended_order_quantity) FROM fact_inventory

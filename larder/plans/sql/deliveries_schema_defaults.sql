-- Delivery facts with the later-added source defaulted.
SELECT * REPLACE (coalesce(source, 'simulator') AS source) FROM fact_deliveries

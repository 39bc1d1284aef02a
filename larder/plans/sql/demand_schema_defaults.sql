-- Demand facts with later-added columns defaulted.
SELECT event_id, event_time, store_id, product_id, quantity,
       coalesce(requested_quantity, 0.0) AS requested_quantity,
       coalesce(lost_sales_quantity, 0.0) AS lost_sales_quantity,
       coalesce(promotion, 0)::SMALLINT AS promotion
FROM fact_demand

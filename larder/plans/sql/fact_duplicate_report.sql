-- Rows, distinct event ids and surplus rows per landed fact table.
SELECT table_name, total_rows, distinct_events, total_rows - distinct_events AS repeated_rows,
       (total_rows - distinct_events) / greatest(total_rows, 1) AS repeated_share
FROM (
  SELECT 'fact_orders' AS table_name, count(*) AS total_rows, count(DISTINCT event_id) AS distinct_events FROM fact_orders
  UNION ALL SELECT 'fact_demand', count(*), count(DISTINCT event_id) FROM fact_demand
  UNION ALL SELECT 'fact_inventory', count(*), count(DISTINCT event_id) FROM fact_inventory
  UNION ALL SELECT 'fact_deliveries', count(*), count(DISTINCT event_id) FROM fact_deliveries
  UNION ALL SELECT 'fact_waste', count(*), count(DISTINCT event_id) FROM fact_waste
  UNION ALL SELECT 'fact_weather', count(*), count(DISTINCT event_id) FROM fact_weather
)

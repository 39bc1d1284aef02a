-- Demand facts with their UTC month.
SELECT *, strftime(timezone('UTC', event_time), '%Y%m') AS event_month FROM fact_demand

-- Per stored supplier over deliveries with both times: on-time rate and ratio-of-sums fill rate.
SELECT supplier_id, count(*) AS deliveries,
       round(count(*) FILTER (WHERE actual_delivery_time <= expected_delivery_time) / count(*), 4) AS on_time_rate,
       round(sum(delivered_quantity) / greatest(sum(ordered_quantity), 1), 4) AS fill_rate
FROM fact_deliveries
WHERE expected_delivery_time IS NOT NULL AND actual_delivery_time IS NOT NULL
GROUP BY 1

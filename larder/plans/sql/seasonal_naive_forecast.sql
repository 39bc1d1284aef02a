-- Next week's demand per day = the same weekday within the last seven days.
SELECT product_id, store_id, CAST(timezone('UTC', event_time) AS DATE) + 7 AS target_day,
       sum(quantity) AS predicted_demand
FROM fact_demand WHERE event_time > TIMESTAMPTZ '2026-06-01 00:00:00+00' - INTERVAL 7 DAY AND event_time <= TIMESTAMPTZ '2026-06-01 00:00:00+00' GROUP BY 1, 2, 3

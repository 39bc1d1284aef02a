-- Status per delivery event, derived where the feed left it empty.
SELECT event_id,
       CASE WHEN status <> '' THEN status
            WHEN expected_delivery_time IS NULL OR actual_delivery_time IS NULL THEN ''
            WHEN actual_delivery_time > expected_delivery_time + INTERVAL 12 HOUR THEN 'delayed'
            ELSE 'delivered' END AS status,
       status = '' AS derived
FROM (SELECT DISTINCT ON (event_id) * FROM fact_deliveries)

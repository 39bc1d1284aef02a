-- Unrounded seven-day KPI parts for the question-answering context.
WITH d AS (
  SELECT coalesce(sum(CASE WHEN coalesce(requested_quantity, 0) > 0 THEN requested_quantity END), 0)
         + coalesce(sum(CASE WHEN coalesce(requested_quantity, 0) = 0 THEN quantity END), 0) AS requested,
         coalesce(sum(quantity), 0) AS fulfilled,
         coalesce(sum(coalesce(lost_sales_quantity, 0)), 0) AS lost
  FROM fact_demand
  WHERE event_time > TIMESTAMPTZ '2026-06-01 00:00:00+00' - INTERVAL 7 DAY
    AND event_time <= TIMESTAMPTZ '2026-06-01 00:00:00+00'
), wst AS (
  SELECT coalesce(sum(quantity), 0) AS units, coalesce(sum(quantity * unit_cost), 0) AS cost
  FROM (SELECT DISTINCT ON (event_id) * FROM fact_waste
        WHERE event_time > TIMESTAMPTZ '2026-06-01 00:00:00+00' - INTERVAL 7 DAY
          AND event_time <= TIMESTAMPTZ '2026-06-01 00:00:00+00')
), dl AS (
  SELECT count(*) FILTER (WHERE actual_delivery_time IS NOT NULL AND coalesce(source, 'simulator') = 'simulator_v2') AS obs,
         count(*) FILTER (WHERE actual_delivery_time IS NOT NULL AND coalesce(source, 'simulator') = 'simulator_v2'
                          AND coalesce(actual_delivery_time <= expected_delivery_time, false)
                          AND delivered_quantity >= ordered_quantity) AS hits
  FROM fact_deliveries
  WHERE event_time > TIMESTAMPTZ '2026-06-01 00:00:00+00' - INTERVAL 7 DAY
    AND event_time <= TIMESTAMPTZ '2026-06-01 00:00:00+00'
)
SELECT d.requested AS requested_units, d.fulfilled AS fulfilled_units, d.lost AS lost_sales_units,
       wst.units AS waste_units, wst.cost AS waste_cost_eur,
       dl.hits / greatest(dl.obs, 1) AS otif_rate, dl.obs AS otif_observations
FROM d, wst, dl

-- Seven-day operations KPIs in one row.
WITH inv AS (
  SELECT store_id, product_id, arg_max(quantity, row(event_time, event_id)) AS q
  FROM fact_inventory
  WHERE event_time > TIMESTAMPTZ '2026-06-01 00:00:00+00' - INTERVAL 7 DAY
    AND event_time <= TIMESTAMPTZ '2026-06-01 00:00:00+00'
  GROUP BY 1, 2
), d AS (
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
                          AND delivered_quantity >= ordered_quantity) AS hits,
         coalesce(sum(delivered_quantity), 0) AS delivered, coalesce(sum(ordered_quantity), 0) AS ordered
  FROM fact_deliveries
  WHERE event_time > TIMESTAMPTZ '2026-06-01 00:00:00+00' - INTERVAL 7 DAY
    AND event_time <= TIMESTAMPTZ '2026-06-01 00:00:00+00'
)
SELECT round(coalesce((SELECT avg(CASE WHEN q > 0 THEN 1.0 ELSE 0.0 END) FROM inv), 0), 4) AS availability_rate,
       round(d.requested, 2) AS requested_units_7d,
       round(d.fulfilled, 2) AS fulfilled_units_7d,
       round(d.lost, 2) AS lost_sales_units_7d,
       round(d.fulfilled / greatest(d.requested, 1), 4) AS service_level_7d,
       round(wst.units, 2) AS waste_units_7d,
       round(wst.cost, 2) AS waste_cost_7d,
       dl.obs AS otif_observations,
       round(dl.hits / greatest(dl.obs, 1), 4) AS otif_rate,
       CASE WHEN dl.obs < 30 THEN 'warming_up' ELSE 'ready' END AS otif_status,
       round(dl.delivered / greatest(dl.ordered, 1), 4) AS delivery_fill_rate
FROM d, wst, dl

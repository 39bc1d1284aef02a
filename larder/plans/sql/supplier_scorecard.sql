-- All-time scorecard per readable supplier beside the catalog reliability.
WITH su AS (
  SELECT legacy_supplier_id AS legacy, min(supplier_id) AS readable FROM dim_suppliers WHERE legacy_supplier_id IS NOT NULL GROUP BY 1
), f AS (
  SELECT coalesce(su.readable, d.supplier_id) AS supplier_id, d.* EXCLUDE (supplier_id)
  FROM fact_deliveries d LEFT JOIN su ON d.supplier_id = su.legacy
), g AS (
  SELECT supplier_id, count(*) AS deliveries,
         CASE WHEN count(*) FILTER (WHERE actual_delivery_time IS NOT NULL AND coalesce(source, 'simulator') = 'simulator_v2') > 0
              THEN count(*) FILTER (WHERE actual_delivery_time IS NOT NULL AND coalesce(source, 'simulator') = 'simulator_v2'
                                    AND coalesce(actual_delivery_time <= expected_delivery_time, false)
                                    AND delivered_quantity >= ordered_quantity)
                   / count(*) FILTER (WHERE actual_delivery_time IS NOT NULL AND coalesce(source, 'simulator') = 'simulator_v2')
         END AS otif_rate,
         sum(delivered_quantity) / greatest(sum(ordered_quantity), 1) AS fill_rate,
         avg(epoch(actual_delivery_time - expected_delivery_time) / 3600.0) AS mean_delay_hours,
         count(*) FILTER (WHERE status = 'delayed') / count(*) AS delay_rate
  FROM f GROUP BY 1
), c AS (SELECT supplier_id, first(reliability_score) AS reliability_score FROM dim_suppliers GROUP BY 1)
SELECT g.*, c.reliability_score FROM g LEFT JOIN c ON g.supplier_id = c.supplier_id

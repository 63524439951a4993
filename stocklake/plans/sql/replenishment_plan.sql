WITH kept AS (
  SELECT sku, update_time AS t, inventory_quantity AS q FROM stock_snapshots WHERE sku IS NOT NULL AND inventory_quantity IS NOT NULL
), turns AS (
  SELECT sku, t, q = 0 AS out, coalesce(lag(q = 0) OVER (PARTITION BY sku ORDER BY t, q), false) AS was_out, q FROM kept
), closed AS (
  SELECT sku, floor(epoch(back) - epoch(t)) / 86400 AS days
  FROM (SELECT sku, t, out, lead(t) OVER (PARTITION BY sku ORDER BY t, q) AS back FROM turns WHERE out <> was_out) WHERE out AND back IS NOT NULL
), own AS (SELECT sku, avg(days) AS days FROM closed GROUP BY sku),
usual AS (SELECT split_part(sku, '-', 1) AS warehouse, avg(days) AS days FROM closed GROUP BY ALL),
latest AS (SELECT sku, max_by(q, (t, q)) AS q FROM kept GROUP BY sku),
demand AS (SELECT sku, sum(demand) AS units FROM demand_draws GROUP BY sku),
rates AS (
  SELECT l.sku, l.q, greatest(l.q, 0) AS on_hand, coalesce(o.days, u.days) AS restock_days,
         coalesce(d.units, 0) / (SELECT date_diff('day', min(drawn_at)::DATE, max(drawn_at)::DATE) + 1 FROM demand_draws) AS daily
  FROM latest l LEFT JOIN demand d USING (sku) LEFT JOIN own o USING (sku) LEFT JOIN usual u ON u.warehouse = split_part(l.sku, '-', 1)
)
SELECT sku, q AS inventory_quantity, daily AS daily_demand, restock_days, CASE WHEN daily > 0 THEN on_hand / daily END AS days_of_cover,
       CASE WHEN restock_days IS NOT NULL THEN greatest(daily * restock_days - on_hand, 0) END AS units_short
FROM rates

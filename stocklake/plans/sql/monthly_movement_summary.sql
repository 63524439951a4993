-- Per warehouse part and UTC month: readings, SKUs, stock-out readings, restocks and unit flows.
WITH s AS (
  SELECT sku, inventory_quantity, timezone('UTC', update_time) AS update_time FROM stock_snapshots
), w AS (
  SELECT *, lag(inventory_quantity) OVER (PARTITION BY sku ORDER BY update_time, inventory_quantity NULLS FIRST) AS pq
  FROM s
), m AS (
  SELECT CASE WHEN strpos(sku, '-') > 0 THEN split_part(sku, '-', 1) ELSE sku END AS warehouse,
         date_trunc('month', update_time) AS month, sku,
         coalesce(inventory_quantity = 0, false) AS oos,
         coalesce(inventory_quantity - pq > 0, false) AS restock,
         CASE WHEN pq IS NULL THEN 0 ELSE inventory_quantity - pq END AS d
  FROM w
)
SELECT warehouse, month, count(*) AS readings, count(DISTINCT sku) AS skus,
       count(*) FILTER (WHERE oos) AS out_of_stock_readings, count(*) FILTER (WHERE restock) AS restocks,
       CAST(sum(d) AS BIGINT) AS net_delta,
       CAST(coalesce(sum(d) FILTER (WHERE d > 0), 0) AS BIGINT) AS units_received,
       CAST(coalesce(-sum(d) FILTER (WHERE d < 0), 0) AS BIGINT) AS units_consumed
FROM m GROUP BY warehouse, month

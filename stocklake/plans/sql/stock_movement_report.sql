-- Per reading: previous level and time, change, out-of-stock and restock flags.
WITH s AS (
  SELECT sku, inventory_quantity, timezone('UTC', update_time) AS update_time FROM stock_snapshots
), w AS (
  SELECT *,
         lag(inventory_quantity) OVER (PARTITION BY sku ORDER BY update_time, inventory_quantity NULLS FIRST) AS prev_quantity,
         lag(update_time) OVER (PARTITION BY sku ORDER BY update_time, inventory_quantity NULLS FIRST) AS prev_update_time
  FROM s
)
SELECT sku,
       CASE WHEN strpos(sku, '-') > 0 THEN split_part(sku, '-', 1) ELSE sku END AS warehouse,
       CASE WHEN strpos(sku, '-') > 0 THEN split_part(sku, '-', 2) END AS product_id,
       inventory_quantity, update_time, prev_quantity, prev_update_time,
       coalesce(inventory_quantity = 0, false) AS out_of_stock_flag,
       CASE WHEN prev_quantity IS NULL THEN 0 ELSE inventory_quantity - prev_quantity END AS product_delta,
       coalesce(inventory_quantity - prev_quantity > 0, false) AS restock_flag
FROM w

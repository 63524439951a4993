-- Movements with whole seconds since the previous reading (0 when the previous quantity is null).
WITH s AS (
  SELECT sku, inventory_quantity, timezone('UTC', update_time) AS update_time FROM stock_snapshots
), w AS (
  SELECT *,
         lag(inventory_quantity) OVER (PARTITION BY sku ORDER BY update_time, inventory_quantity NULLS FIRST) AS prev_quantity,
         lag(update_time) OVER (PARTITION BY sku ORDER BY update_time, inventory_quantity NULLS FIRST) AS prev_update_time
  FROM s
)
SELECT sku, inventory_quantity, update_time, prev_quantity, prev_update_time,
       CASE WHEN prev_quantity IS NULL THEN 0 ELSE inventory_quantity - prev_quantity END AS product_delta,
       CASE WHEN prev_quantity IS NULL THEN 0
            ELSE CAST(floor((epoch_us(update_time) - epoch_us(prev_update_time)) / 1000000) AS BIGINT) END AS time_delta,
       coalesce(inventory_quantity - prev_quantity > 0, false) AS restock_flag
FROM w

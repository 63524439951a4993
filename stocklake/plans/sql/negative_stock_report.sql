-- Negative readings with the quantity of the SKU's previous reading.
WITH s AS (
  SELECT sku, inventory_quantity, timezone('UTC', update_time) AS update_time, load_id FROM stock_snapshots
), w AS (
  SELECT *, lag(inventory_quantity) OVER (PARTITION BY sku ORDER BY update_time, inventory_quantity NULLS FIRST) AS prev_quantity
  FROM s
)
SELECT sku, update_time, load_id, inventory_quantity, prev_quantity FROM w WHERE inventory_quantity < 0

-- Distinct readings over all four columns, with how many copies were loaded.
SELECT sku, inventory_quantity, timezone('UTC', update_time) AS update_time, load_id, count(*) AS copies
FROM stock_snapshots GROUP BY ALL

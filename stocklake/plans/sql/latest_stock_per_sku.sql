-- Latest reading with a known quantity per SKU, and the count of such readings.
SELECT sku,
       arg_max(inventory_quantity, (timezone('UTC', update_time), inventory_quantity)) AS inventory_quantity,
       max(timezone('UTC', update_time)) AS update_time,
       count(*) AS readings
FROM stock_snapshots
WHERE sku IS NOT NULL AND inventory_quantity IS NOT NULL
GROUP BY sku

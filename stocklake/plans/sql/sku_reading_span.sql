-- First and last reading, readings, null readings and active UTC days per SKU.
SELECT sku,
       min(timezone('UTC', update_time)) AS first_time,
       max(timezone('UTC', update_time)) AS last_time,
       count(*) AS readings,
       count(*) FILTER (WHERE inventory_quantity IS NULL) AS null_readings,
       count(DISTINCT CAST(timezone('UTC', update_time) AS DATE)) AS active_days
FROM stock_snapshots
WHERE sku IS NOT NULL
GROUP BY sku

-- Reading time moved forward by five minutes.
SELECT sku, timezone('UTC', update_time) AS update_time,
       timezone('UTC', update_time) + INTERVAL 5 MINUTE AS shifted_time
FROM stock_snapshots

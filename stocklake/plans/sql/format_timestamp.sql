-- Reading time as ISO text to the second, fraction dropped.
SELECT sku, timezone('UTC', update_time) AS update_time,
       strftime(timezone('UTC', update_time), '%Y-%m-%dT%H:%M:%S') AS update_time_text
FROM stock_snapshots

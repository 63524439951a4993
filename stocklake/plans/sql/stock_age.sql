-- units numbered in order of arrival: those up to the number of units that left are gone
WITH levels AS (
  SELECT sku, update_time, greatest(max(inventory_quantity), 0) AS level FROM stock_snapshots
  WHERE sku IS NOT NULL AND inventory_quantity IS NOT NULL GROUP BY ALL
), steps AS (
  SELECT *, level - coalesce(lag(level) OVER (PARTITION BY sku ORDER BY update_time), 0) AS change FROM levels
), numbered AS (
  SELECT *, sum(greatest(change, 0)) OVER (PARTITION BY sku ORDER BY update_time) AS upto, sum(greatest(-change, 0)) OVER (PARTITION BY sku) AS gone FROM steps
), remaining AS (
  SELECT sku, update_time AS received_at, change AS units_received, least(change, upto - gone) AS units_left FROM numbered WHERE change > 0
)
SELECT sku, received_at, units_received, units_left::BIGINT AS units_left,
       floor((epoch_us((SELECT max(update_time) FROM stock_snapshots)) - epoch_us(received_at)) / 86400000000)::BIGINT AS age_days
FROM remaining WHERE units_left > 0

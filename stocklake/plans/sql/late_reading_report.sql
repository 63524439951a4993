-- Readings older than the newest reading of the same SKU in an earlier load.
WITH s AS (
  SELECT sku, inventory_quantity, timezone('UTC', update_time) AS update_time, load_id FROM stock_snapshots
), per_load AS (
  SELECT sku, load_id, max(update_time) AS t FROM s GROUP BY sku, load_id
), ref AS (
  SELECT sku, load_id,
         max(t) OVER (PARTITION BY sku ORDER BY load_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_earlier_time
  FROM per_load
)
SELECT s.sku, s.update_time, s.inventory_quantity, s.load_id, ref.newest_earlier_time,
       CAST(floor((epoch_us(ref.newest_earlier_time) - epoch_us(s.update_time)) / 1000000) AS BIGINT) AS lag_seconds
FROM s JOIN ref ON s.sku IS NOT DISTINCT FROM ref.sku AND s.load_id = ref.load_id
WHERE s.update_time < ref.newest_earlier_time

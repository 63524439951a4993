-- One row per stock-out: first zero reading after a non-zero (or no) reading, and the next non-zero reading.
WITH s AS (
  SELECT sku, inventory_quantity AS q, timezone('UTC', update_time) AS t
  FROM stock_snapshots WHERE sku IS NOT NULL AND inventory_quantity IS NOT NULL
), w AS (
  SELECT *, lag(q) OVER (PARTITION BY sku ORDER BY t, q) AS pq FROM s
), edges AS (
  SELECT sku, t, q FROM w WHERE (q = 0) <> coalesce(pq = 0, false)
), paired AS (
  SELECT *, lead(t) OVER (PARTITION BY sku ORDER BY t, q) AS nt FROM edges
)
SELECT sku, t AS out_at, nt AS restocked_at,
       CAST(floor((epoch_us(nt) - epoch_us(t)) / 1000000) AS BIGINT) AS seconds_to_restock
FROM paired WHERE q = 0

-- Runs of equal stock per SKU with valid-from and valid-to times.
WITH s AS (
  SELECT sku, inventory_quantity AS q, timezone('UTC', update_time) AS t
  FROM stock_snapshots WHERE sku IS NOT NULL AND inventory_quantity IS NOT NULL
), w AS (SELECT *, lag(q) OVER (PARTITION BY sku ORDER BY t, q) AS pq FROM s),
starts AS (SELECT sku, q, t FROM w WHERE pq IS NULL OR pq <> q),
runs AS (SELECT *, lead(t) OVER (PARTITION BY sku ORDER BY t, q) AS nt FROM starts)
SELECT sku, q AS inventory_quantity, t AS valid_from, nt AS valid_to, nt IS NULL AS is_current FROM runs

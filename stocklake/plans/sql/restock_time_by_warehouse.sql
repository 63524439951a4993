-- Restock times per warehouse part and UTC month of stock-out.
WITH s AS (
  SELECT sku, inventory_quantity AS q, timezone('UTC', update_time) AS t
  FROM stock_snapshots WHERE sku IS NOT NULL AND inventory_quantity IS NOT NULL
), w AS (SELECT *, lag(q) OVER (PARTITION BY sku ORDER BY t, q) AS pq FROM s),
edges AS (SELECT sku, t, q FROM w WHERE (q = 0) <> coalesce(pq = 0, false)),
paired AS (SELECT *, lead(t) OVER (PARTITION BY sku ORDER BY t, q) AS nt FROM edges),
rt AS (
  SELECT sku, t AS out_at, nt AS restocked_at,
         CAST(floor((epoch_us(nt) - epoch_us(t)) / 1000000) AS BIGINT) AS s
  FROM paired WHERE q = 0
)
SELECT CASE WHEN strpos(sku, '-') > 0 THEN split_part(sku, '-', 1) ELSE sku END AS warehouse,
       date_trunc('month', out_at) AS month,
       count(*) AS stockouts, count(*) FILTER (WHERE restocked_at IS NULL) AS open_stockouts,
       avg(s) AS avg_seconds, max(s) AS max_seconds, count(DISTINCT sku) AS skus_affected
FROM rt GROUP BY 1, 2

-- Month-end totals per warehouse row next to the previous calendar month's.
WITH s AS (
  SELECT sku, inventory_quantity AS q, timezone('UTC', update_time) AS t
  FROM stock_snapshots WHERE sku IS NOT NULL
), r AS (
  SELECT *, date_trunc('month', t) AS month,
         row_number() OVER (PARTITION BY sku, date_trunc('month', t) ORDER BY t DESC, q DESC NULLS LAST) AS rn
  FROM s
), ends AS (SELECT * FROM r WHERE rn = 1),
wh AS (SELECT DISTINCT warehouse_id, warehouse_name, country FROM warehouse_overview),
bw AS (
  SELECT ends.month, wh.warehouse_id, wh.warehouse_name, wh.country,
         CAST(sum(ends.q) AS BIGINT) AS total_quantity
  FROM ends JOIN wh
    ON wh.warehouse_id = CASE WHEN strpos(ends.sku, '-') > 0 THEN split_part(ends.sku, '-', 1) ELSE ends.sku END
  GROUP BY ALL
)
SELECT a.month, a.warehouse_id, a.warehouse_name, a.country, a.total_quantity,
       b.total_quantity AS prev_total, a.total_quantity - b.total_quantity AS change
FROM bw a LEFT JOIN bw b
  ON b.month = a.month - INTERVAL 1 MONTH
 AND a.warehouse_id IS NOT DISTINCT FROM b.warehouse_id
 AND a.warehouse_name IS NOT DISTINCT FROM b.warehouse_name
 AND a.country IS NOT DISTINCT FROM b.country

-- Current stock against the latest history reading per SKU.
WITH cur AS (
  SELECT sku, count(DISTINCT coalesce(CAST(inventory_quantity AS VARCHAR), '<null>')) AS variants,
         min(inventory_quantity) AS q
  FROM warehouse_product WHERE sku IS NOT NULL GROUP BY sku
), ranked AS (
  SELECT sku, inventory_quantity AS q, timezone('UTC', update_time) AS t,
         row_number() OVER (PARTITION BY sku ORDER BY update_time DESC, inventory_quantity DESC NULLS LAST) AS rn
  FROM stock_snapshots WHERE sku IS NOT NULL
), hist AS (SELECT sku, q, t FROM ranked WHERE rn = 1)
SELECT coalesce(cur.sku, hist.sku) AS sku,
       CASE WHEN cur.sku IS NOT NULL AND cur.variants = 1 THEN cur.q END AS current_quantity,
       hist.q AS history_quantity, hist.t AS history_time,
       CASE WHEN cur.sku IS NOT NULL AND cur.variants > 1 THEN 'conflict'
            WHEN hist.sku IS NULL THEN 'only_current'
            WHEN cur.sku IS NULL THEN 'only_history'
            WHEN cur.q IS NOT DISTINCT FROM hist.q THEN 'match'
            ELSE 'differ' END AS status
FROM cur FULL OUTER JOIN hist ON cur.sku = hist.sku

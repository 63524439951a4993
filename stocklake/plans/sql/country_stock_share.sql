-- Each warehouse row's share of its country's month-end stock.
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
SELECT month, country, warehouse_id, warehouse_name, total_quantity,
       CASE WHEN total_quantity IS NULL OR coalesce(sum(total_quantity) OVER (PARTITION BY month, country), 0) = 0 THEN NULL
            ELSE total_quantity / (sum(total_quantity) OVER (PARTITION BY month, country))::DOUBLE END AS share
FROM bw

-- Month-end stock per country.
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
         sum(ends.q) AS total_quantity, count(*) AS skus
  FROM ends JOIN wh
    ON wh.warehouse_id = CASE WHEN strpos(ends.sku, '-') > 0 THEN split_part(ends.sku, '-', 1) ELSE ends.sku END
  GROUP BY ALL
)
SELECT month, country, CAST(sum(total_quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT warehouse_id) AS warehouses, CAST(sum(skus) AS BIGINT) AS skus
FROM bw GROUP BY month, country

-- Last reading per SKU and UTC month; a null quantity loses a tie in time.
WITH s AS (
  SELECT sku, inventory_quantity AS q, timezone('UTC', update_time) AS t
  FROM stock_snapshots WHERE sku IS NOT NULL
), r AS (
  SELECT *, date_trunc('month', t) AS period_start,
         row_number() OVER (PARTITION BY sku, date_trunc('month', t) ORDER BY t DESC, q DESC NULLS LAST) AS rn
  FROM s
)
SELECT sku, period_start, q AS inventory_quantity, t AS update_time FROM r WHERE rn = 1

-- The 20 most-read SKUs and their share of all rows.
WITH c AS (
  SELECT sku, count(*) AS readings FROM stock_snapshots WHERE sku IS NOT NULL GROUP BY sku
), r AS (
  SELECT row_number() OVER (ORDER BY readings DESC, sku) AS rank, sku, readings FROM c
)
SELECT CAST(rank AS INTEGER) AS rank, sku, readings,
       readings / (SELECT count(*) FROM stock_snapshots)::DOUBLE AS share
FROM r WHERE rank <= 20

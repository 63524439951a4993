-- Consecutive distinct reading times of a SKU more than 24 hours apart.
WITH d AS (
  SELECT DISTINCT sku, timezone('UTC', update_time) AS t FROM stock_snapshots WHERE sku IS NOT NULL
), w AS (SELECT *, lag(t) OVER (PARTITION BY sku ORDER BY t) AS pt FROM d)
SELECT sku, pt AS gap_start, t AS gap_end,
       CAST(floor((epoch_us(t) - epoch_us(pt)) / 1000000) AS BIGINT) AS gap_seconds
FROM w WHERE epoch_us(t) - epoch_us(pt) > 86400000000

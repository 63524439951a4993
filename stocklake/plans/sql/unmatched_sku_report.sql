-- Current-stock SKUs whose warehouse part matches no warehouse id; fixable if trimming and upper-casing would match.
WITH p AS (
  SELECT sku, count(*) AS stock_rows,
         CASE WHEN strpos(sku, '-') > 0 THEN split_part(sku, '-', 1) ELSE sku END AS warehouse_part
  FROM warehouse_product WHERE sku IS NOT NULL GROUP BY sku
), ids AS (SELECT DISTINCT warehouse_id FROM warehouse_overview WHERE warehouse_id IS NOT NULL),
fixed AS (
  SELECT DISTINCT upper(regexp_replace(warehouse_id, '^[\s\x{00A0}\x{FEFF}]+|[\s\x{00A0}\x{FEFF}]+$', '', 'g')) AS f FROM ids
)
SELECT sku, warehouse_part, stock_rows,
       upper(regexp_replace(warehouse_part, '^[\s\x{00A0}\x{FEFF}]+|[\s\x{00A0}\x{FEFF}]+$', '', 'g')) IN (SELECT f FROM fixed WHERE f <> '') AS fixable
FROM p WHERE warehouse_part NOT IN (SELECT warehouse_id FROM ids)

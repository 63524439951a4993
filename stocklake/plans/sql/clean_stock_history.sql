WITH cleaned AS (
  SELECT upper(regexp_replace(sku, '^[\s\x{00A0}\x{FEFF}]+|[\s\x{00A0}\x{FEFF}]+$', '', 'g')) AS sku, update_time, inventory_quantity
  FROM stock_snapshots WHERE inventory_quantity >= 0
), known AS (
  SELECT DISTINCT upper(regexp_replace(warehouse_id, '^[\s\x{00A0}\x{FEFF}]+|[\s\x{00A0}\x{FEFF}]+$', '', 'g')) AS warehouse_id FROM warehouse_overview
)
SELECT sku, split_part(sku, '-', 1) AS warehouse_id, split_part(sku, '-', 2) AS product_id, update_time,
       max(inventory_quantity) AS inventory_quantity, count(*) AS source_rows, min(inventory_quantity) <> max(inventory_quantity) AS conflict
FROM cleaned WHERE regexp_full_match(sku, '[^-]*-[0-9]+') AND split_part(sku, '-', 1) IN (SELECT warehouse_id FROM known)
GROUP BY sku, update_time

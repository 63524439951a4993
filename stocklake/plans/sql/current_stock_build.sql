-- Warehouses joined to current stock: the four-column current-stock table.
SELECT wo.warehouse_name, wo.warehouse_id, wo.country, wp.inventory_quantity
FROM warehouse_overview wo
JOIN warehouse_product wp
  ON wo.warehouse_id = CASE WHEN strpos(wp.sku, '-') > 0 THEN split_part(wp.sku, '-', 1) ELSE wp.sku END

-- Warehouses joined to current stock on the SKU's warehouse part, labelled with the warehouse row's month.
SELECT wo.warehouse_name, wo.warehouse_id, wo.country,
       CASE WHEN strpos(wp.sku, '-') > 0 THEN split_part(wp.sku, '-', 2) END AS product_id,
       wp.inventory_quantity,
       date_trunc('month', timezone('UTC', wo.update_time)) AS reporting_month
FROM warehouse_overview wo
JOIN warehouse_product wp
  ON wo.warehouse_id = CASE WHEN strpos(wp.sku, '-') > 0 THEN split_part(wp.sku, '-', 1) ELSE wp.sku END

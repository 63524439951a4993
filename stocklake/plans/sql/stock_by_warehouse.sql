-- Total units per reporting month, country and warehouse.
WITH r AS (
  SELECT wo.warehouse_name, wo.warehouse_id, wo.country, wp.inventory_quantity,
         date_trunc('month', timezone('UTC', wo.update_time)) AS reporting_month
  FROM warehouse_overview wo
  JOIN warehouse_product wp
    ON wo.warehouse_id = CASE WHEN strpos(wp.sku, '-') > 0 THEN split_part(wp.sku, '-', 1) ELSE wp.sku END
)
SELECT reporting_month, country, warehouse_id, warehouse_name,
       CAST(sum(inventory_quantity) AS BIGINT) AS total_quantity, count(*) AS stock_rows
FROM r GROUP BY ALL

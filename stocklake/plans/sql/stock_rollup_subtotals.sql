-- Monthly totals per (country, warehouse), per country and overall.
WITH r AS (
  SELECT wo.warehouse_id, wo.country, wp.inventory_quantity,
         date_trunc('month', timezone('UTC', wo.update_time)) AS reporting_month
  FROM warehouse_overview wo
  JOIN warehouse_product wp
    ON wo.warehouse_id = CASE WHEN strpos(wp.sku, '-') > 0 THEN split_part(wp.sku, '-', 1) ELSE wp.sku END
)
SELECT reporting_month, 'warehouse' AS level, country, warehouse_id,
       CAST(sum(inventory_quantity) AS BIGINT) AS total_quantity, count(*) AS stock_rows
FROM r GROUP BY reporting_month, country, warehouse_id
UNION ALL
SELECT reporting_month, 'country', country, NULL,
       CAST(sum(inventory_quantity) AS BIGINT), count(*)
FROM r GROUP BY reporting_month, country
UNION ALL
SELECT reporting_month, 'all', NULL, NULL, CAST(sum(inventory_quantity) AS BIGINT), count(*)
FROM r GROUP BY reporting_month

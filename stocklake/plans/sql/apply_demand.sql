-- Each demand draw against every stock row of its SKU: floor at zero, top up 10 unless the warehouse is KEN.
SELECT d.draw_id, p.sku, p.inventory_quantity, d.demand,
       CASE WHEN p.inventory_quantity IS NULL OR d.demand IS NULL THEN NULL
            ELSE greatest(p.inventory_quantity - d.demand, 0)
                 + CASE WHEN (CASE WHEN strpos(p.sku, '-') > 0 THEN split_part(p.sku, '-', 1) ELSE p.sku END) = 'KEN' THEN 0 ELSE 10 END
       END AS new_quantity
FROM demand_draws d JOIN warehouse_product p ON d.sku = p.sku

-- The demo stock rule with use 4 and refill 10.
SELECT sku, inventory_quantity,
       CASE WHEN inventory_quantity - 4 > 0 THEN inventory_quantity - 4 ELSE inventory_quantity + 10 END AS new_quantity
FROM warehouse_product

-- Catalog stock band of every product.
SELECT product_id, stock_quantity,
       CASE WHEN stock_quantity > 5 THEN 'IN_STOCK' WHEN stock_quantity >= 1 THEN 'LOW'
            ELSE 'OUT' END AS stock_band
FROM product

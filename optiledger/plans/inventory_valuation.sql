-- Stock value of every product of a known type, largest first, low stock below 5.
WITH p AS (
    SELECT product_id, brand,
           CASE product_type_id WHEN 1 THEN 'FRAME' WHEN 2 THEN 'SUNGLASSES'
                WHEN 3 THEN 'CONTACTLENS' WHEN 4 THEN 'LENS' END AS type_name,
           stock_quantity, price,
           CAST(stock_quantity * price AS DECIMAL(38,2)) AS stock_value,
           stock_quantity < 5 AS low_stock
    FROM product
)
SELECT *, CAST(row_number() OVER (ORDER BY stock_value DESC NULLS LAST, product_id) AS INTEGER)
          AS position
FROM p WHERE type_name IS NOT NULL

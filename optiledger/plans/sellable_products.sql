-- In-stock products of a known type with a 'brand - TYPE (price TL)' label, by brand.
WITH p AS (
    SELECT *, CASE product_type_id WHEN 1 THEN 'FRAME' WHEN 2 THEN 'SUNGLASSES'
                   WHEN 3 THEN 'CONTACTLENS' WHEN 4 THEN 'LENS' END AS type_name
    FROM product WHERE stock_quantity > 0 AND product_type_id BETWEEN 1 AND 4
)
SELECT product_id, product_type_id, type_name,
       brand || ' - ' || type_name || ' (' || CAST(CAST(ROUND(price, 2) AS DECIMAL(38,2)) AS VARCHAR)
           || ' TL)' AS product_info,
       price, stock_quantity
FROM p ORDER BY brand, product_id

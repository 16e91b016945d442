-- Distinct sale lines of existing products with exact, 4-decimal line amounts.
WITH lines AS (SELECT DISTINCT * FROM sale_item)
SELECT l.transaction_id, l.product_id, p.brand,
       CASE p.product_type_id WHEN 1 THEN 'FRAME' WHEN 2 THEN 'SUNGLASSES'
            WHEN 3 THEN 'CONTACTLENS' WHEN 4 THEN 'LENS' END AS type_name,
       l.quantity, l.unit_price, l.tax_rate, l.prescription_id,
       CAST(l.unit_price * l.quantity AS DECIMAL(19,4)) AS sub_total,
       CAST(ROUND(l.unit_price * l.quantity * l.tax_rate * 0.01, 4) AS DECIMAL(19,4)) AS tax_amount,
       CAST(ROUND(l.unit_price * l.quantity * CAST(100 + l.tax_rate AS DECIMAL(6,2)) * 0.01, 4)
            AS DECIMAL(19,4)) AS line_total
FROM lines l JOIN product p USING (product_id)

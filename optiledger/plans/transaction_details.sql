-- Priced lines of sales and one service row per repair.
WITH lines AS (SELECT DISTINCT * FROM sale_item)
SELECT l.transaction_id, l.product_id, 'SALE' AS detail_type, p.brand AS item_name,
       CASE p.product_type_id WHEN 1 THEN 'FRAME' WHEN 2 THEN 'SUNGLASSES'
            WHEN 3 THEN 'CONTACTLENS' WHEN 4 THEN 'LENS' END AS category,
       l.quantity, l.unit_price, l.tax_rate,
       CAST(l.unit_price * l.quantity AS DECIMAL(19,4)) AS pre_tax_total,
       CAST(ROUND(l.unit_price * l.quantity * l.tax_rate * 0.01, 4) AS DECIMAL(19,4)) AS tax_amount,
       CAST(CAST(l.unit_price * l.quantity AS DECIMAL(19,4))
            + CAST(ROUND(l.unit_price * l.quantity * l.tax_rate * 0.01, 4) AS DECIMAL(19,4))
            AS DECIMAL(19,4)) AS total_price,
       NULL::VARCHAR AS description, NULL::VARCHAR AS status
FROM lines l JOIN product p USING (product_id)
JOIN shop_transactions t USING (transaction_id)
WHERE t.transaction_type_id = 1
UNION ALL
SELECT transaction_id, NULL, 'REPAIR', 'Tamir Hizmeti', 'SERVICE', 1, total_amount, NULL,
       NULL, NULL, total_amount, repair_description, repair_status
FROM shop_transactions WHERE transaction_type_id = 2

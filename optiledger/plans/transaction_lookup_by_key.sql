-- Header, priced lines and payments of every transaction that a payment request names.
WITH ids AS (SELECT DISTINCT transaction_id FROM payment_requests),
priced AS (
    SELECT l.*, p.brand, CASE p.product_type_id WHEN 1 THEN 'FRAME' WHEN 2 THEN 'SUNGLASSES'
                              WHEN 3 THEN 'CONTACTLENS' WHEN 4 THEN 'LENS' END AS type_name,
           CAST(unit_price * quantity AS DECIMAL(19,4)) AS sub_total,
           CAST(ROUND(unit_price * quantity * tax_rate * 0.01, 4) AS DECIMAL(19,4)) AS tax_amount,
           CAST(ROUND(unit_price * quantity * CAST(100 + tax_rate AS DECIMAL(6,2)) * 0.01, 4) AS DECIMAL(19,4))
               AS line_total
    FROM (SELECT DISTINCT * FROM sale_item) l JOIN product p USING (product_id)
), lines AS (
    SELECT transaction_id, LIST(ROW(product_id, brand, type_name, quantity, unit_price, tax_rate, sub_total,
                                    tax_amount, line_total) ORDER BY product_id) AS lines
    FROM priced WHERE type_name IS NOT NULL GROUP BY transaction_id
), paid AS (
    SELECT transaction_id, LIST(ROW(payment_id, payment_date, amount_paid, payment_type)
                                ORDER BY payment_date DESC NULLS LAST, payment_id DESC) AS payments
    FROM payment GROUP BY transaction_id
)
SELECT t.transaction_id, t.customer_id, c.first_name || ' ' || c.last_name AS customer_name, t.staff_id,
       s.first_name || ' ' || s.last_name AS staff_name,
       CASE transaction_type_id WHEN 1 THEN 'SALE' ELSE 'REPAIR' END AS type_name, transaction_date,
       total_amount, remaining_balance,
       CASE WHEN transaction_type_id = 1 AND lines IS NOT NULL THEN lines ELSE [] END AS lines,
       COALESCE(payments, []) AS payments
FROM ids JOIN shop_transactions t USING (transaction_id) JOIN customers c USING (customer_id)
JOIN staff s ON s.staff_id = t.staff_id
LEFT JOIN lines l ON l.transaction_id = t.transaction_id LEFT JOIN paid p ON p.transaction_id = t.transaction_id
WHERE transaction_type_id IN (1, 2)

-- Payments of sales and repairs of known customers, newest first.
SELECT p.payment_id, p.transaction_id, p.payment_date, p.amount_paid, p.payment_type,
       c.first_name || ' ' || c.last_name AS customer_name,
       CASE t.transaction_type_id WHEN 1 THEN 'SALE' ELSE 'REPAIR' END AS type_name
FROM payment p JOIN shop_transactions t USING (transaction_id)
JOIN customers c ON c.customer_id = t.customer_id
WHERE t.transaction_type_id IN (1, 2)
ORDER BY p.payment_date DESC NULLS LAST, p.payment_id DESC

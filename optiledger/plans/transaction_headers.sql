-- Headers of sales and repairs with customer, staff and type names.
SELECT t.transaction_id, t.customer_id, c.first_name || ' ' || c.last_name AS customer_name,
       t.staff_id, s.first_name || ' ' || s.last_name AS staff_name,
       CASE t.transaction_type_id WHEN 1 THEN 'SALE' ELSE 'REPAIR' END AS type_name,
       t.transaction_date, t.total_amount, t.remaining_balance
FROM shop_transactions t JOIN customers c USING (customer_id) JOIN staff s USING (staff_id)
WHERE t.transaction_type_id IN (1, 2)

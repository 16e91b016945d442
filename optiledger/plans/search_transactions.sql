-- Sales of June 2024 (whole end day) with customer and staff names, newest first.
SELECT t.transaction_id, t.transaction_date, t.customer_id,
       c.first_name || ' ' || c.last_name AS customer_name,
       s.first_name || ' ' || s.last_name AS staff_name,
       'SALE' AS type_name, t.total_amount, t.remaining_balance
FROM shop_transactions t JOIN customers c USING (customer_id) JOIN staff s USING (staff_id)
WHERE t.transaction_type_id = 1
  AND t.transaction_date >= TIMESTAMP '2024-06-01 00:00:00'
  AND t.transaction_date < TIMESTAMP '2024-07-01 00:00:00'
ORDER BY t.transaction_date DESC, t.transaction_id DESC

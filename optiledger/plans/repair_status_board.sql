-- Repairs that are neither completed nor delivered, with their age at the start of 2025.
SELECT t.transaction_id, LOWER(TRIM(repair_status)) AS status,
       CAST(DATE '2025-01-01' - CAST(transaction_date AS DATE) AS INTEGER) AS age_days,
       c.first_name || ' ' || c.last_name AS customer_name, s.first_name || ' ' || s.last_name AS staff_name,
       repair_description, transaction_date, remaining_balance
FROM shop_transactions t LEFT JOIN customers c USING (customer_id) LEFT JOIN staff s ON s.staff_id = t.staff_id
WHERE transaction_type_id = 2 AND COALESCE(LOWER(TRIM(repair_status)), '') NOT IN ('completed', 'delivered')
ORDER BY status, transaction_date NULLS LAST, t.transaction_id

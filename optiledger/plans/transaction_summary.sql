-- Count, total, pending balance and open count over sales and repairs of known people.
SELECT COUNT(*) AS transaction_count,
       CAST(COALESCE(SUM(t.total_amount), 0) AS DECIMAL(38,4)) AS total_amount,
       CAST(COALESCE(SUM(t.remaining_balance), 0) AS DECIMAL(38,4)) AS pending_balance,
       COUNT(*) FILTER (WHERE t.remaining_balance > 0) AS open_count
FROM shop_transactions t
JOIN customers c USING (customer_id) JOIN staff s USING (staff_id)
WHERE t.transaction_type_id IN (1, 2)

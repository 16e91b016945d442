-- Per customer with transactions: summed stored balance, latest date, number of transactions.
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name,
       CAST(SUM(t.remaining_balance) AS DECIMAL(38,4)) AS total_outstanding,
       MAX(t.transaction_date) AS last_transaction_date,
       COUNT(*) AS transaction_count
FROM customers c JOIN shop_transactions t USING (customer_id)
GROUP BY c.customer_id, c.first_name, c.last_name

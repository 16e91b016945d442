-- Customers owing money, largest first, with the grand total owed.
WITH balances AS (
    SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name,
           CAST(SUM(t.remaining_balance) AS DECIMAL(38,4)) AS total_outstanding,
           MAX(t.transaction_date) AS last_transaction_date, COUNT(*) AS transaction_count
    FROM customers c JOIN shop_transactions t USING (customer_id)
    GROUP BY c.customer_id, c.first_name, c.last_name
), owing AS (SELECT * FROM balances WHERE total_outstanding > 0)
SELECT *,
       CAST(row_number() OVER (ORDER BY total_outstanding DESC, customer_id) AS INTEGER) AS position,
       CAST(SUM(total_outstanding) OVER () AS DECIMAL(38,4)) AS grand_total
FROM owing

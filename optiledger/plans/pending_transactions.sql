-- Open transactions of known customers with formatted date and picker label.
SELECT t.transaction_id, t.total_amount, t.remaining_balance,
       strftime(t.transaction_date, '%d/%m/%Y') AS date_text,
       c.first_name || ' ' || c.last_name AS customer_name,
       '#' || CAST(t.transaction_id AS VARCHAR) || ' - ' || c.first_name || ' ' || c.last_name
           || ' (Balance: ' || CAST(CAST(ROUND(t.remaining_balance, 2) AS DECIMAL(38,2)) AS VARCHAR)
           || ' TL)' AS display_text
FROM shop_transactions t JOIN customers c USING (customer_id)
WHERE t.remaining_balance > 0
ORDER BY t.transaction_date DESC, t.transaction_id DESC

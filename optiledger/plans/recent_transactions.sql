-- The five latest sales and repairs of each customer.
WITH ranked AS (
    SELECT customer_id,
           CAST(row_number() OVER (PARTITION BY customer_id
                ORDER BY transaction_date DESC NULLS LAST, transaction_id DESC) AS INTEGER)
               AS recency,
           transaction_id, transaction_date,
           CASE transaction_type_id WHEN 1 THEN 'SALE' ELSE 'REPAIR' END AS type_name,
           total_amount, remaining_balance
    FROM shop_transactions WHERE transaction_type_id IN (1, 2)
)
SELECT * FROM ranked WHERE recency <= 5

-- Charges and payments of each known customer in order of time, with the balance after each.
WITH charges AS (
    SELECT t.* FROM shop_transactions t WHERE customer_id IN (SELECT customer_id FROM customers)
), entries AS (
    SELECT customer_id, transaction_date AS entry_date,
           CASE transaction_type_id WHEN 1 THEN 'SALE' WHEN 2 THEN 'REPAIR' ELSE 'OTHER' END AS entry_kind,
           transaction_id, NULL::BIGINT AS payment_id, total_amount AS amount
    FROM charges
    UNION ALL
    SELECT customer_id, payment_date, 'PAYMENT', transaction_id, payment_id, -amount_paid
    FROM payment JOIN charges USING (transaction_id)
)
SELECT customer_id, ROW_NUMBER() OVER w AS entry_no, entry_date, entry_kind, transaction_id, payment_id, amount,
       CAST(SUM(amount) OVER (w ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,4)) AS running_balance
FROM entries
WINDOW w AS (PARTITION BY customer_id ORDER BY entry_date NULLS FIRST, payment_id IS NOT NULL,
             COALESCE(payment_id, transaction_id))

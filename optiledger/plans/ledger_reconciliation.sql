-- Transactions whose total disagrees with their lines or with total - balance - payments.
WITH ls AS (
    SELECT transaction_id,
           SUM(CAST(ROUND(unit_price * quantity * CAST(100 + tax_rate AS DECIMAL(6,2)) * 0.01, 4)
               AS DECIMAL(19,4))) AS l
    FROM (SELECT DISTINCT * FROM sale_item) GROUP BY transaction_id
), ps AS (SELECT transaction_id, SUM(amount_paid) AS p FROM payment GROUP BY transaction_id),
r AS (
    SELECT t.transaction_id, t.transaction_type_id, t.total_amount, t.remaining_balance,
           CAST(COALESCE(l, 0) AS DECIMAL(38,4)) AS line_total,
           CAST(COALESCE(p, 0) AS DECIMAL(38,4)) AS paid
    FROM shop_transactions t LEFT JOIN ls USING (transaction_id) LEFT JOIN ps USING (transaction_id)
)
SELECT *,
       CAST(CASE WHEN transaction_type_id = 1 THEN total_amount - line_total END AS DECIMAL(38,4))
           AS line_gap,
       CAST(total_amount - remaining_balance - paid AS DECIMAL(38,4)) AS payment_gap
FROM r
WHERE (transaction_type_id = 1 AND total_amount - line_total <> 0)
   OR total_amount - remaining_balance - paid <> 0

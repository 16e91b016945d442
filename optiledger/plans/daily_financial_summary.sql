-- Per calendar day: sales and repairs (revenue, stored balance, count) and all payments.
WITH facts AS (
    SELECT CAST(transaction_date AS DATE) AS report_date, total_amount AS revenue,
           NULL::DECIMAL(19,4) AS cash, remaining_balance AS balance, 1 AS n
    FROM shop_transactions WHERE transaction_type_id IN (1, 2)
    UNION ALL
    SELECT CAST(payment_date AS DATE), NULL, amount_paid, NULL, 0 FROM payment
)
SELECT report_date,
       CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(38,4)) AS total_revenue,
       CAST(COALESCE(SUM(cash), 0) AS DECIMAL(38,4)) AS cash_collected,
       CAST(COALESCE(SUM(balance), 0) AS DECIMAL(38,4)) AS total_remaining_balance,
       CAST(SUM(n) AS BIGINT) AS transaction_count
FROM facts GROUP BY report_date

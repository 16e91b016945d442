-- The daily summary for every day of December 2024 and 2025-01-01, zeros on idle days.
WITH days AS (
    SELECT CAST(d AS DATE) AS report_date
    FROM generate_series(DATE '2024-12-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d)
), facts AS (
    SELECT CAST(transaction_date AS DATE) AS report_date, total_amount AS revenue,
           NULL::DECIMAL(19,4) AS cash, remaining_balance AS balance, 1 AS n
    FROM shop_transactions WHERE transaction_type_id IN (1, 2)
    UNION ALL
    SELECT CAST(payment_date AS DATE), NULL, amount_paid, NULL, 0 FROM payment
), daily AS (
    SELECT report_date, SUM(revenue) AS r, SUM(cash) AS c, SUM(balance) AS b, SUM(n) AS n
    FROM facts GROUP BY report_date
)
SELECT days.report_date,
       CAST(COALESCE(r, 0) AS DECIMAL(38,4)) AS total_revenue,
       CAST(COALESCE(c, 0) AS DECIMAL(38,4)) AS cash_collected,
       CAST(COALESCE(b, 0) AS DECIMAL(38,4)) AS total_remaining_balance,
       CAST(COALESCE(n, 0) AS BIGINT) AS transaction_count
FROM days LEFT JOIN daily USING (report_date)

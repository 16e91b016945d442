-- Per month from 2021-01 to 2025-01: the daily summary summed over the month.
WITH months AS (
    SELECT year(d) AS y, month(d) AS m
    FROM generate_series(DATE '2021-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(d)
), facts AS (
    SELECT transaction_date AS ts, total_amount AS revenue, NULL::DECIMAL(19,4) AS cash,
           remaining_balance AS balance, 1 AS n
    FROM shop_transactions WHERE transaction_type_id IN (1, 2)
    UNION ALL
    SELECT payment_date, NULL, amount_paid, NULL, 0 FROM payment
), monthly AS (
    SELECT year(ts) AS y, month(ts) AS m, SUM(revenue) AS r, SUM(cash) AS c,
           SUM(balance) AS b, SUM(n) AS n
    FROM facts WHERE ts IS NOT NULL GROUP BY 1, 2
)
SELECT CAST(months.y AS VARCHAR) || ' - ' || CAST(months.m AS VARCHAR) AS period,
       CAST(COALESCE(r, 0) AS DECIMAL(38,4)) AS total_revenue,
       CAST(COALESCE(c, 0) AS DECIMAL(38,4)) AS cash_inflow,
       CAST(COALESCE(b, 0) AS DECIMAL(38,4)) AS pending_receivables,
       CAST(COALESCE(n, 0) AS BIGINT) AS transaction_count
FROM months LEFT JOIN monthly USING (y, m)

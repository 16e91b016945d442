-- Open amounts at each month end of 2021 to 2024, by the age of the debt.
WITH ends AS (
    SELECT CAST(LAST_DAY(m) AS DATE) AS month_end
    FROM RANGE(TIMESTAMP '2021-01-01', TIMESTAMP '2025-01-01', INTERVAL 1 MONTH) r(m)
), paid AS (
    SELECT e.month_end, p.transaction_id, SUM(p.amount_paid) AS paid
    FROM ends e JOIN payment p ON p.payment_date IS NULL OR CAST(p.payment_date AS DATE) <= e.month_end
    GROUP BY ALL
), owed AS (
    SELECT e.month_end, e.month_end - CAST(t.transaction_date AS DATE) AS age,
           t.total_amount - COALESCE(p.paid, 0) AS amount
    FROM ends e JOIN shop_transactions t ON CAST(t.transaction_date AS DATE) <= e.month_end
    LEFT JOIN paid p ON p.month_end = e.month_end AND p.transaction_id = t.transaction_id
)
SELECT month_end, COUNT(amount) AS open_transactions,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(38,4)) AS open_amount,
       CAST(COALESCE(SUM(amount) FILTER (age <= 30), 0) AS DECIMAL(38,4)) AS days_0_30,
       CAST(COALESCE(SUM(amount) FILTER (age BETWEEN 31 AND 60), 0) AS DECIMAL(38,4)) AS days_31_60,
       CAST(COALESCE(SUM(amount) FILTER (age BETWEEN 61 AND 90), 0) AS DECIMAL(38,4)) AS days_61_90,
       CAST(COALESCE(SUM(amount) FILTER (age > 90), 0) AS DECIMAL(38,4)) AS days_over_90
FROM ends LEFT JOIN (SELECT * FROM owed WHERE amount > 0) USING (month_end)
GROUP BY month_end

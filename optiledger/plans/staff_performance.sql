-- Sales per staff member from 2024-12-01 00:00 to 2025-01-01 00:00 inclusive, ranked.
WITH sales AS (
    SELECT staff_id, COUNT(*) AS n, SUM(total_amount) AS revenue
    FROM shop_transactions
    WHERE transaction_type_id = 1
      AND transaction_date >= TIMESTAMP '2024-12-01 00:00:00'
      AND transaction_date <= TIMESTAMP '2025-01-01 00:00:00'
    GROUP BY staff_id
), joined AS (
    SELECT s.staff_id, s.first_name || ' ' || s.last_name AS staff_name,
           CAST(COALESCE(n, 0) AS BIGINT) AS total_transactions,
           CAST(COALESCE(revenue, 0) AS DECIMAL(38,4)) AS total_revenue
    FROM staff s LEFT JOIN sales USING (staff_id)
)
SELECT *, CAST(row_number() OVER (ORDER BY total_revenue DESC, staff_id) AS INTEGER) AS rank
FROM joined

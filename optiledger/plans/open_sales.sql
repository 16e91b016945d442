-- Sale headers opened for the distinct baskets of known customers and staff.
WITH ok AS (
    SELECT DISTINCT b.seq, b.customer_id, b.staff_id, b.submitted_at
    FROM baskets b
    WHERE b.customer_id IN (SELECT customer_id FROM customers)
      AND b.staff_id IN (SELECT staff_id FROM staff)
)
SELECT seq,
       (SELECT MAX(transaction_id) FROM shop_transactions) + row_number() OVER (ORDER BY seq)
           AS transaction_id,
       customer_id, staff_id, submitted_at AS transaction_date,
       CAST(0 AS DECIMAL(19,4)) AS total_amount, CAST(0 AS DECIMAL(19,4)) AS remaining_balance,
       CAST(1 AS BIGINT) AS transaction_type_id
FROM ok

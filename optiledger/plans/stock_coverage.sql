-- Days that each product's stock lasts at the pace of the 90 days before 2025.
WITH sold AS (
    SELECT product_id, SUM(quantity) AS units
    FROM (SELECT DISTINCT * FROM sale_item) JOIN shop_transactions USING (transaction_id)
    WHERE transaction_type_id = 1 AND transaction_date < TIMESTAMP '2025-01-01'
      AND transaction_date >= TIMESTAMP '2025-01-01' - INTERVAL 90 DAY
    GROUP BY product_id
)
SELECT product_id, brand, product_type_id, stock_quantity, CAST(COALESCE(units, 0) AS BIGINT) AS units_sold,
       CASE WHEN units > 0 THEN CAST(GREATEST(stock_quantity, 0) AS DOUBLE) * 90 / units END AS days_left
FROM product LEFT JOIN sold USING (product_id)

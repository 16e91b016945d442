-- Home-page figures for 2024-12-31.
SELECT (SELECT COUNT(*) FROM staff) AS staff_count,
       (SELECT COUNT(*) FROM customers) AS customer_count,
       (SELECT COUNT(*) FROM product) AS product_count,
       (SELECT COUNT(*) FROM product WHERE stock_quantity < 5) AS low_stock_count,
       (SELECT CAST(COALESCE(SUM(amount_paid), 0) AS DECIMAL(38,4)) FROM payment
         WHERE CAST(payment_date AS DATE) = DATE '2024-12-31') AS today_payments,
       (SELECT COUNT(*) FROM shop_transactions
         WHERE CAST(transaction_date AS DATE) = DATE '2024-12-31') AS today_transactions,
       (SELECT CAST(COALESCE(SUM(total_amount), 0) AS DECIMAL(38,4)) FROM shop_transactions
         WHERE CAST(transaction_date AS DATE) = DATE '2024-12-31') AS today_revenue,
       (SELECT CAST(COALESCE(SUM(remaining_balance), 0) AS DECIMAL(38,4)) FROM shop_transactions
         WHERE remaining_balance > 0) AS pending_total

-- Row rule violations of salary, stock, price, balance, quantity and payment.
SELECT 'staff' AS table_name, staff_id AS row_key, 'salary' AS rule FROM staff WHERE salary < 0
UNION ALL SELECT 'product', product_id, 'stock' FROM product WHERE stock_quantity < 0
UNION ALL SELECT 'product', product_id, 'price' FROM product WHERE price < 0
UNION ALL SELECT 'shop_transactions', transaction_id, 'balance' FROM shop_transactions
          WHERE remaining_balance < 0 OR remaining_balance > total_amount
UNION ALL SELECT 'sale_item', transaction_id, 'quantity' FROM sale_item WHERE quantity <= 0
UNION ALL SELECT 'payment', payment_id, 'payment' FROM payment WHERE amount_paid <= 0

-- Stored rows whose non-NULL foreign key has no parent row.
SELECT 'customers' AS table_name, customer_id AS row_key, 'registered_by_staff_id' AS column_name,
       registered_by_staff_id AS missing_value
FROM customers WHERE registered_by_staff_id IS NOT NULL
  AND registered_by_staff_id NOT IN (SELECT staff_id FROM staff)
UNION ALL SELECT 'prescription', prescription_id, 'staff_id', staff_id FROM prescription
  WHERE staff_id IS NOT NULL AND staff_id NOT IN (SELECT staff_id FROM staff)
UNION ALL SELECT 'shop_transactions', transaction_id, 'staff_id', staff_id FROM shop_transactions
  WHERE staff_id IS NOT NULL AND staff_id NOT IN (SELECT staff_id FROM staff)
UNION ALL SELECT 'prescription', prescription_id, 'customer_id', customer_id FROM prescription
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
UNION ALL SELECT 'shop_transactions', transaction_id, 'customer_id', customer_id
  FROM shop_transactions
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
UNION ALL SELECT 'product_spec', product_id, 'product_id', product_id FROM product_spec
  WHERE product_id NOT IN (SELECT product_id FROM product)
UNION ALL SELECT 'product_materials', id, 'product_id', product_id FROM product_materials
  WHERE product_id NOT IN (SELECT product_id FROM product)
UNION ALL SELECT 'sale_item', transaction_id, 'product_id', product_id FROM sale_item
  WHERE product_id NOT IN (SELECT product_id FROM product)
UNION ALL SELECT 'product_materials', id, 'material_id', material_id FROM product_materials
  WHERE material_id NOT IN (SELECT material_id FROM materials)
UNION ALL SELECT 'sale_item', transaction_id, 'prescription_id', prescription_id FROM sale_item
  WHERE prescription_id IS NOT NULL
    AND prescription_id NOT IN (SELECT prescription_id FROM prescription)
UNION ALL SELECT 'payment', payment_id, 'transaction_id', transaction_id FROM payment
  WHERE transaction_id NOT IN (SELECT transaction_id FROM shop_transactions)
UNION ALL SELECT 'sale_item', transaction_id, 'transaction_id', transaction_id FROM sale_item
  WHERE transaction_id NOT IN (SELECT transaction_id FROM shop_transactions
                               WHERE transaction_type_id = 1)
UNION ALL SELECT 'product', product_id, 'product_type_id', product_type_id FROM product
  WHERE product_type_id NOT BETWEEN 1 AND 4
UNION ALL SELECT 'shop_transactions', transaction_id, 'transaction_type_id', transaction_type_id
  FROM shop_transactions WHERE transaction_type_id NOT IN (1, 2)

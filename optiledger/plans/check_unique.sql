-- Key values held by two or more stored rows; text compared ignoring case.
SELECT 'staff' AS table_name, 'staff_id' AS key_name,
       CASE WHEN MIN(CAST(staff_id AS VARCHAR)) = MAX(CAST(staff_id AS VARCHAR)) THEN MIN(CAST(staff_id AS VARCHAR)) ELSE CAST(staff_id AS VARCHAR) END AS key_value,
       COUNT(*) AS occurrences
FROM staff WHERE staff_id IS NOT NULL
GROUP BY CAST(staff_id AS VARCHAR) HAVING COUNT(*) > 1
UNION ALL
SELECT 'staff' AS table_name, 'email' AS key_name,
       CASE WHEN MIN(email) = MAX(email) THEN MIN(email) ELSE lower(email) END AS key_value,
       COUNT(*) AS occurrences
FROM staff WHERE email IS NOT NULL
GROUP BY lower(email) HAVING COUNT(*) > 1
UNION ALL
SELECT 'staff' AS table_name, 'phone_number' AS key_name,
       CASE WHEN MIN(phone_number) = MAX(phone_number) THEN MIN(phone_number) ELSE lower(phone_number) END AS key_value,
       COUNT(*) AS occurrences
FROM staff WHERE phone_number IS NOT NULL
GROUP BY lower(phone_number) HAVING COUNT(*) > 1
UNION ALL
SELECT 'customers' AS table_name, 'customer_id' AS key_name,
       CASE WHEN MIN(CAST(customer_id AS VARCHAR)) = MAX(CAST(customer_id AS VARCHAR)) THEN MIN(CAST(customer_id AS VARCHAR)) ELSE CAST(customer_id AS VARCHAR) END AS key_value,
       COUNT(*) AS occurrences
FROM customers WHERE customer_id IS NOT NULL
GROUP BY CAST(customer_id AS VARCHAR) HAVING COUNT(*) > 1
UNION ALL
SELECT 'customers' AS table_name, 'national_id' AS key_name,
       CASE WHEN MIN(national_id) = MAX(national_id) THEN MIN(national_id) ELSE lower(national_id) END AS key_value,
       COUNT(*) AS occurrences
FROM customers WHERE national_id IS NOT NULL
GROUP BY lower(national_id) HAVING COUNT(*) > 1
UNION ALL
SELECT 'customers' AS table_name, 'mail_address' AS key_name,
       CASE WHEN MIN(mail_address) = MAX(mail_address) THEN MIN(mail_address) ELSE lower(mail_address) END AS key_value,
       COUNT(*) AS occurrences
FROM customers WHERE mail_address IS NOT NULL
GROUP BY lower(mail_address) HAVING COUNT(*) > 1
UNION ALL
SELECT 'materials' AS table_name, 'material_id' AS key_name,
       CASE WHEN MIN(CAST(material_id AS VARCHAR)) = MAX(CAST(material_id AS VARCHAR)) THEN MIN(CAST(material_id AS VARCHAR)) ELSE CAST(material_id AS VARCHAR) END AS key_value,
       COUNT(*) AS occurrences
FROM materials WHERE material_id IS NOT NULL
GROUP BY CAST(material_id AS VARCHAR) HAVING COUNT(*) > 1
UNION ALL
SELECT 'materials' AS table_name, 'material_name' AS key_name,
       CASE WHEN MIN(material_name) = MAX(material_name) THEN MIN(material_name) ELSE lower(material_name) END AS key_value,
       COUNT(*) AS occurrences
FROM materials WHERE material_name IS NOT NULL
GROUP BY lower(material_name) HAVING COUNT(*) > 1
UNION ALL
SELECT 'product' AS table_name, 'product_id' AS key_name,
       CASE WHEN MIN(CAST(product_id AS VARCHAR)) = MAX(CAST(product_id AS VARCHAR)) THEN MIN(CAST(product_id AS VARCHAR)) ELSE CAST(product_id AS VARCHAR) END AS key_value,
       COUNT(*) AS occurrences
FROM product WHERE product_id IS NOT NULL
GROUP BY CAST(product_id AS VARCHAR) HAVING COUNT(*) > 1
UNION ALL
SELECT 'product_spec' AS table_name, 'product_id+spec_kind' AS key_name,
       CASE WHEN MIN(CAST(product_id AS VARCHAR) || '|' || spec_kind) = MAX(CAST(product_id AS VARCHAR) || '|' || spec_kind) THEN MIN(CAST(product_id AS VARCHAR) || '|' || spec_kind) ELSE CAST(product_id AS VARCHAR) || '|' || lower(spec_kind) END AS key_value,
       COUNT(*) AS occurrences
FROM product_spec WHERE product_id IS NOT NULL AND spec_kind IS NOT NULL
GROUP BY CAST(product_id AS VARCHAR) || '|' || lower(spec_kind) HAVING COUNT(*) > 1
UNION ALL
SELECT 'product_spec' AS table_name, 'model_or_serial' AS key_name,
       CASE WHEN MIN(model_or_serial) = MAX(model_or_serial) THEN MIN(model_or_serial) ELSE lower(model_or_serial) END AS key_value,
       COUNT(*) AS occurrences
FROM product_spec WHERE model_or_serial IS NOT NULL AND spec_kind <> 'FRAME'
GROUP BY lower(model_or_serial) HAVING COUNT(*) > 1
UNION ALL
SELECT 'product_materials' AS table_name, 'id' AS key_name,
       CASE WHEN MIN(CAST(id AS VARCHAR)) = MAX(CAST(id AS VARCHAR)) THEN MIN(CAST(id AS VARCHAR)) ELSE CAST(id AS VARCHAR) END AS key_value,
       COUNT(*) AS occurrences
FROM product_materials WHERE id IS NOT NULL
GROUP BY CAST(id AS VARCHAR) HAVING COUNT(*) > 1
UNION ALL
SELECT 'prescription' AS table_name, 'prescription_id' AS key_name,
       CASE WHEN MIN(CAST(prescription_id AS VARCHAR)) = MAX(CAST(prescription_id AS VARCHAR)) THEN MIN(CAST(prescription_id AS VARCHAR)) ELSE CAST(prescription_id AS VARCHAR) END AS key_value,
       COUNT(*) AS occurrences
FROM prescription WHERE prescription_id IS NOT NULL
GROUP BY CAST(prescription_id AS VARCHAR) HAVING COUNT(*) > 1
UNION ALL
SELECT 'shop_transactions' AS table_name, 'transaction_id' AS key_name,
       CASE WHEN MIN(CAST(transaction_id AS VARCHAR)) = MAX(CAST(transaction_id AS VARCHAR)) THEN MIN(CAST(transaction_id AS VARCHAR)) ELSE CAST(transaction_id AS VARCHAR) END AS key_value,
       COUNT(*) AS occurrences
FROM shop_transactions WHERE transaction_id IS NOT NULL
GROUP BY CAST(transaction_id AS VARCHAR) HAVING COUNT(*) > 1
UNION ALL
SELECT 'shop_transactions' AS table_name, 'invoice_id' AS key_name,
       CASE WHEN MIN(CAST(invoice_id AS VARCHAR)) = MAX(CAST(invoice_id AS VARCHAR)) THEN MIN(CAST(invoice_id AS VARCHAR)) ELSE CAST(invoice_id AS VARCHAR) END AS key_value,
       COUNT(*) AS occurrences
FROM shop_transactions WHERE invoice_id IS NOT NULL
GROUP BY CAST(invoice_id AS VARCHAR) HAVING COUNT(*) > 1
UNION ALL
SELECT 'shop_transactions' AS table_name, 'invoice_number' AS key_name,
       CASE WHEN MIN(invoice_number) = MAX(invoice_number) THEN MIN(invoice_number) ELSE lower(invoice_number) END AS key_value,
       COUNT(*) AS occurrences
FROM shop_transactions WHERE invoice_number IS NOT NULL
GROUP BY lower(invoice_number) HAVING COUNT(*) > 1
UNION ALL
SELECT 'sale_item' AS table_name, 'transaction_id+product_id' AS key_name,
       CASE WHEN MIN(CAST(transaction_id AS VARCHAR) || '|' || CAST(product_id AS VARCHAR)) = MAX(CAST(transaction_id AS VARCHAR) || '|' || CAST(product_id AS VARCHAR)) THEN MIN(CAST(transaction_id AS VARCHAR) || '|' || CAST(product_id AS VARCHAR)) ELSE CAST(transaction_id AS VARCHAR) || '|' || CAST(product_id AS VARCHAR) END AS key_value,
       COUNT(*) AS occurrences
FROM sale_item WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY CAST(transaction_id AS VARCHAR) || '|' || CAST(product_id AS VARCHAR) HAVING COUNT(*) > 1
UNION ALL
SELECT 'payment' AS table_name, 'payment_id' AS key_name,
       CASE WHEN MIN(CAST(payment_id AS VARCHAR)) = MAX(CAST(payment_id AS VARCHAR)) THEN MIN(CAST(payment_id AS VARCHAR)) ELSE CAST(payment_id AS VARCHAR) END AS key_value,
       COUNT(*) AS occurrences
FROM payment WHERE payment_id IS NOT NULL
GROUP BY CAST(payment_id AS VARCHAR) HAVING COUNT(*) > 1

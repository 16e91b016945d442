-- Field violations per stored row: required text, length limits, e-mail shape, ranges.
SELECT 'staff' AS table_name, staff_id AS row_key, 'first_name' AS column_name, 'required' AS rule FROM staff WHERE first_name IS NULL OR trim(first_name) = ''
UNION ALL SELECT 'staff', staff_id, 'last_name', 'required' FROM staff WHERE last_name IS NULL OR trim(last_name) = ''
UNION ALL SELECT 'staff', staff_id, 'email', 'required' FROM staff WHERE email IS NULL OR trim(email) = ''
UNION ALL SELECT 'staff', staff_id, 'first_name', 'length' FROM staff WHERE length(first_name) > 50
UNION ALL SELECT 'staff', staff_id, 'last_name', 'length' FROM staff WHERE length(last_name) > 50
UNION ALL SELECT 'staff', staff_id, 'email', 'length' FROM staff WHERE length(email) > 100
UNION ALL SELECT 'staff', staff_id, 'position', 'length' FROM staff WHERE length(position) > 50
UNION ALL SELECT 'staff', staff_id, 'phone_number', 'length' FROM staff WHERE length(phone_number) > 15
UNION ALL SELECT 'staff', staff_id, 'email', 'email' FROM staff WHERE email IS NOT NULL AND NOT regexp_full_match(email, '[^@]+@[^@]+')
UNION ALL SELECT 'customers', customer_id, 'national_id', 'required' FROM customers WHERE national_id IS NULL OR trim(national_id) = ''
UNION ALL SELECT 'customers', customer_id, 'first_name', 'required' FROM customers WHERE first_name IS NULL OR trim(first_name) = ''
UNION ALL SELECT 'customers', customer_id, 'last_name', 'required' FROM customers WHERE last_name IS NULL OR trim(last_name) = ''
UNION ALL SELECT 'customers', customer_id, 'national_id', 'length' FROM customers WHERE length(national_id) > 20
UNION ALL SELECT 'customers', customer_id, 'first_name', 'length' FROM customers WHERE length(first_name) > 50
UNION ALL SELECT 'customers', customer_id, 'last_name', 'length' FROM customers WHERE length(last_name) > 50
UNION ALL SELECT 'customers', customer_id, 'mail_address', 'length' FROM customers WHERE length(mail_address) > 100
UNION ALL SELECT 'customers', customer_id, 'insurance_info', 'length' FROM customers WHERE length(insurance_info) > 100
UNION ALL SELECT 'customers', customer_id, 'mail_address', 'email' FROM customers WHERE mail_address IS NOT NULL AND NOT regexp_full_match(mail_address, '[^@]+@[^@]+')
UNION ALL SELECT 'materials', material_id, 'material_name', 'required' FROM materials WHERE material_name IS NULL OR trim(material_name) = ''
UNION ALL SELECT 'materials', material_id, 'material_name', 'length' FROM materials WHERE length(material_name) > 50
UNION ALL SELECT 'materials', material_id, 'description', 'length' FROM materials WHERE length(description) > 255
UNION ALL SELECT 'product', product_id, 'brand', 'required' FROM product WHERE brand IS NULL OR trim(brand) = ''
UNION ALL SELECT 'product', product_id, 'brand', 'length' FROM product WHERE length(brand) > 50
UNION ALL SELECT 'product_spec', product_id, 'model_or_serial', 'required' FROM product_spec WHERE model_or_serial IS NULL OR trim(model_or_serial) = ''
UNION ALL SELECT 'product_spec', product_id, 'model_or_serial', 'length' FROM product_spec WHERE length(model_or_serial) > CASE WHEN spec_kind = 'FRAME' THEN 100 ELSE 50 END
UNION ALL SELECT 'product_spec', product_id, 'colour', 'length' FROM product_spec WHERE length(colour) > 50
UNION ALL SELECT 'product_spec', product_id, 'size', 'length' FROM product_spec WHERE length(size) > 20
UNION ALL SELECT 'product_spec', product_id, 'lens_type', 'length' FROM product_spec WHERE length(lens_type) > 50
UNION ALL SELECT 'product_materials', id, 'component_part', 'length' FROM product_materials WHERE length(component_part) > 50
UNION ALL SELECT 'prescription', prescription_id, 'doctor_name', 'length' FROM prescription WHERE length(doctor_name) > 100
UNION ALL SELECT 'prescription', prescription_id, 'right_sph', 'range' FROM prescription WHERE abs(right_sph) > 20
UNION ALL SELECT 'prescription', prescription_id, 'right_cyl', 'range' FROM prescription WHERE abs(right_cyl) > 10
UNION ALL SELECT 'prescription', prescription_id, 'right_ax', 'range' FROM prescription WHERE right_ax < 0 OR right_ax > 180
UNION ALL SELECT 'prescription', prescription_id, 'left_sph', 'range' FROM prescription WHERE abs(left_sph) > 20
UNION ALL SELECT 'prescription', prescription_id, 'left_cyl', 'range' FROM prescription WHERE abs(left_cyl) > 10
UNION ALL SELECT 'prescription', prescription_id, 'left_ax', 'range' FROM prescription WHERE left_ax < 0 OR left_ax > 180
UNION ALL SELECT 'shop_transactions', transaction_id, 'repair_description', 'length' FROM shop_transactions WHERE length(repair_description) > 255
UNION ALL SELECT 'shop_transactions', transaction_id, 'repair_status', 'length' FROM shop_transactions WHERE length(repair_status) > 50
UNION ALL SELECT 'shop_transactions', transaction_id, 'invoice_number', 'length' FROM shop_transactions WHERE length(invoice_number) > 50
UNION ALL SELECT 'shop_transactions', transaction_id, 'invoice_status', 'length' FROM shop_transactions WHERE length(invoice_status) > 20
UNION ALL SELECT 'shop_transactions', transaction_id, 'total_amount', 'range' FROM shop_transactions WHERE transaction_type_id = 2 AND (total_amount < 0.01 OR total_amount > 100000)
UNION ALL SELECT 'payment', payment_id, 'payment_type', 'length' FROM payment WHERE length(payment_type) > 20
UNION ALL SELECT 'payment', payment_id, 'received_by', 'length' FROM payment WHERE length(received_by) > 50
UNION ALL SELECT 'payment', payment_id, 'card_owner', 'length' FROM payment WHERE length(card_owner) > 100
UNION ALL SELECT 'payment', payment_id, 'amount_paid', 'range' FROM payment WHERE amount_paid < 0.01 OR amount_paid > 1000000

-- Picker lists of customers, staff, product types and materials.
SELECT 'customer' AS list_name, customer_id AS id, first_name || ' ' || last_name AS label,
       NULL::VARCHAR AS description FROM customers
UNION ALL
SELECT 'staff', staff_id, first_name || ' ' || last_name, NULL FROM staff
UNION ALL
SELECT 'product_type', id, label, NULL
FROM (VALUES (1, 'FRAME'), (2, 'SUNGLASSES'), (3, 'CONTACTLENS'), (4, 'LENS')) v(id, label)
UNION ALL
SELECT 'material', material_id, material_name, COALESCE(description, '') FROM materials

-- Customers with the registering staff member's name, by last then first name.
SELECT c.customer_id, c.national_id, c.first_name, c.last_name, c.mail_address,
       c.insurance_info, c.registered_by_staff_id, s.first_name || ' ' || s.last_name AS staff_name
FROM customers c JOIN staff s ON s.staff_id = c.registered_by_staff_id
ORDER BY c.last_name, c.first_name, c.customer_id

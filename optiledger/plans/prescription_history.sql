-- Prescriptions of known customers with optional examiner, newest first.
SELECT r.*, c.first_name || ' ' || c.last_name AS customer_name,
       s.first_name || ' ' || s.last_name AS examiner_name
FROM prescription r JOIN customers c USING (customer_id)
LEFT JOIN staff s ON s.staff_id = r.staff_id
ORDER BY r.date_of_prescription DESC, r.prescription_id DESC

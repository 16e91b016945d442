-- Distinct sale lines whose prescription belongs to another customer.
SELECT l.transaction_id, l.product_id, l.prescription_id,
       t.customer_id AS transaction_customer_id, r.customer_id AS prescription_customer_id
FROM (SELECT DISTINCT * FROM sale_item WHERE prescription_id IS NOT NULL) l
JOIN shop_transactions t USING (transaction_id)
JOIN prescription r ON r.prescription_id = l.prescription_id
WHERE t.customer_id <> r.customer_id

-- Every transaction with a known staff member, labelled, newest first per customer.
SELECT t.customer_id, t.transaction_id, t.transaction_date,
       CASE t.transaction_type_id WHEN 1 THEN 'Satış' WHEN 2 THEN 'Tamir' ELSE 'Bilinmiyor' END
           AS process_type,
       t.total_amount, t.remaining_balance, s.first_name || ' ' || s.last_name AS served_by
FROM shop_transactions t JOIN staff s USING (staff_id)
ORDER BY t.customer_id, t.transaction_date DESC NULLS LAST, t.transaction_id DESC

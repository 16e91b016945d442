-- Invoices of existing customers with summed line tax and subtotal (0 without lines).
WITH lines AS (
    SELECT transaction_id,
           SUM(CAST(ROUND(unit_price * quantity * tax_rate * 0.01, 4) AS DECIMAL(19,4))) AS tax,
           SUM(CAST(unit_price * quantity AS DECIMAL(19,4))) AS sub
    FROM (SELECT DISTINCT * FROM sale_item) GROUP BY transaction_id
)
SELECT t.invoice_id, t.invoice_number, t.transaction_date AS invoice_date,
       c.first_name || ' ' || c.last_name AS customer_name, c.national_id,
       CAST(COALESCE(tax, 0) AS DECIMAL(38,4)) AS total_tax_amount,
       CAST(COALESCE(sub, 0) AS DECIMAL(38,4)) AS sub_total,
       t.invoice_status, t.is_e_invoice
FROM shop_transactions t JOIN customers c USING (customer_id)
LEFT JOIN lines USING (transaction_id)
WHERE t.invoice_id IS NOT NULL

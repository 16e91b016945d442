-- Net, tax and gross amount of the lines of sales that were not cancelled, per month and rate.
WITH lines AS (
    SELECT *, unit_price * quantity AS net FROM (SELECT DISTINCT * FROM sale_item)
)
SELECT CAST(YEAR(transaction_date) AS INTEGER) AS year, CAST(MONTH(transaction_date) AS INTEGER) AS month, tax_rate,
       COUNT(*) AS line_count, CAST(COALESCE(SUM(net), 0) AS DECIMAL(38,4)) AS net_amount,
       CAST(COALESCE(SUM(ROUND(net * tax_rate * 0.01, 4)), 0) AS DECIMAL(38,4)) AS tax_amount,
       CAST(COALESCE(SUM(ROUND(net * CAST(100 + tax_rate AS DECIMAL(6,2)) * 0.01, 4)), 0) AS DECIMAL(38,4))
           AS gross_amount
FROM lines JOIN shop_transactions USING (transaction_id)
WHERE transaction_type_id = 1 AND COALESCE(UPPER(TRIM(invoice_status)), '') <> 'CANCELLED'
GROUP BY ALL

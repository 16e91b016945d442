-- Per transaction: summed line amounts (lines of unknown products included) and payments.
WITH lines AS (
    SELECT transaction_id,
           CAST(unit_price * quantity AS DECIMAL(19,4)) AS sub_total,
           CAST(ROUND(unit_price * quantity * tax_rate * 0.01, 4) AS DECIMAL(19,4)) AS tax_amount,
           CAST(ROUND(unit_price * quantity * CAST(100 + tax_rate AS DECIMAL(6,2)) * 0.01, 4)
                AS DECIMAL(19,4)) AS line_total
    FROM (SELECT DISTINCT * FROM sale_item)
), ls AS (
    SELECT transaction_id, SUM(sub_total) AS s, SUM(tax_amount) AS t, SUM(line_total) AS l
    FROM lines GROUP BY transaction_id
), ps AS (SELECT transaction_id, SUM(amount_paid) AS p FROM payment GROUP BY transaction_id)
SELECT transaction_id,
       CAST(COALESCE(s, 0) AS DECIMAL(38,4)) AS sub_total,
       CAST(COALESCE(t, 0) AS DECIMAL(38,4)) AS tax_amount,
       CAST(COALESCE(l, 0) AS DECIMAL(38,4)) AS line_total,
       CAST(COALESCE(p, 0) AS DECIMAL(38,4)) AS amount_paid
FROM shop_transactions LEFT JOIN ls USING (transaction_id) LEFT JOIN ps USING (transaction_id)

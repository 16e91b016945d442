-- The five products most often bought together with each product.
WITH held AS (
    SELECT DISTINCT transaction_id, product_id FROM sale_item
    WHERE transaction_id IN (SELECT transaction_id FROM shop_transactions WHERE transaction_type_id = 1)
      AND product_id IN (SELECT product_id FROM product)
), n AS (SELECT product_id, COUNT(*) AS n FROM held GROUP BY product_id),
pairs AS (
    SELECT a.product_id, b.product_id AS companion_id, COUNT(*) AS sales_together
    FROM held a JOIN held b ON a.transaction_id = b.transaction_id AND a.product_id <> b.product_id
    GROUP BY ALL
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY sales_together DESC, companion_id) AS position
    FROM pairs
)
SELECT r.product_id, CAST(position AS INTEGER) AS position, companion_id, sales_together,
       CAST(sales_together * (SELECT COUNT(DISTINCT transaction_id) FROM held) AS DOUBLE) / (a.n * b.n) AS lift
FROM ranked r JOIN n a ON a.product_id = r.product_id JOIN n b ON b.product_id = r.companion_id
WHERE position <= 5

-- Baskets without prescription listing existing lens products.
WITH b AS (SELECT DISTINCT * FROM baskets WHERE prescription_id IS NULL),
e AS (SELECT seq, product_ids[i] AS product_id FROM b, range(1, len(product_ids) + 1) r(i))
SELECT seq, CAST(COUNT(*) AS INTEGER) AS lens_entries
FROM e JOIN product p USING (product_id)
WHERE e.product_id > 0 AND p.product_type_id IN (3, 4)
GROUP BY seq

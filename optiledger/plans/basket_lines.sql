-- One row per product entry of each distinct basket.
WITH b AS (SELECT DISTINCT * FROM baskets),
e AS (
    SELECT seq, CAST(i - 1 AS INTEGER) AS position, product_ids[i] AS product_id,
           CAST(COALESCE(quantities[i], 1) AS INTEGER) AS quantity
    FROM b, range(1, len(product_ids) + 1) r(i)
)
SELECT e.seq, e.position, e.product_id, e.quantity,
       CASE WHEN e.product_id > 0 THEN p.product_type_id END AS product_type_id,
       (e.product_id <= 0 OR e.quantity <= 0) AS skipped
FROM e LEFT JOIN product p ON p.product_id = e.product_id

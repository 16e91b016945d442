-- Frames whose brand contains 'lu' (any case), by price descending, NULL prices last.
WITH s AS (
    SELECT product_id,
           MAX(CASE WHEN spec_kind = 'FRAME' THEN model_or_serial END) AS mf,
           MAX(CASE WHEN spec_kind = 'SUNGLASSES' THEN model_or_serial END) AS ms,
           MAX(CASE WHEN spec_kind = 'CONTACTLENS' THEN model_or_serial END) AS mc,
           MAX(CASE WHEN spec_kind = 'LENS' THEN model_or_serial END) AS ml,
           MAX(CASE WHEN spec_kind = 'FRAME' THEN colour END) AS cf,
           MAX(CASE WHEN spec_kind = 'SUNGLASSES' THEN colour END) AS cs,
           MAX(CASE WHEN spec_kind = 'CONTACTLENS' THEN colour END) AS cc
    FROM product_spec GROUP BY product_id
), c AS (
    SELECT p.product_id, p.brand, 'FRAME' AS product_type, p.price, p.stock_quantity,
           COALESCE(mf, ms, mc, ml, 'Tanımsız') AS model_or_serial,
           COALESCE(cf, cs, cc, 'Standart') AS color_info
    FROM product p LEFT JOIN s USING (product_id)
    WHERE p.product_type_id = 1 AND p.brand ILIKE '%lu%'
)
SELECT *, CAST(row_number() OVER (ORDER BY price DESC NULLS LAST, product_id) AS INTEGER)
          AS position
FROM c

-- Products with a colour containing 'black', a material containing 'titan', price 1000-5000.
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
)
SELECT p.product_id, p.brand,
       CASE p.product_type_id WHEN 1 THEN 'FRAME' WHEN 2 THEN 'SUNGLASSES'
            WHEN 3 THEN 'CONTACTLENS' WHEN 4 THEN 'LENS' END AS product_type,
       p.stock_quantity, p.price,
       CASE p.product_type_id WHEN 1 THEN mf WHEN 2 THEN ms WHEN 3 THEN mc WHEN 4 THEN ml END
           AS model_or_serial,
       COALESCE(cf, cs, cc, 'N/A') AS color_info
FROM product p LEFT JOIN s USING (product_id)
WHERE p.product_type_id BETWEEN 1 AND 4
  AND p.price >= 1000 AND p.price <= 5000
  AND (cf ILIKE '%black%' OR cs ILIKE '%black%' OR cc ILIKE '%black%')
  AND EXISTS (SELECT 1 FROM product_materials pm JOIN materials m USING (material_id)
              WHERE pm.product_id = p.product_id AND m.material_name ILIKE '%titan%')

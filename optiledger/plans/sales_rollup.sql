-- Sales, units and revenue by year, product type and brand, with all subtotals.
WITH lines AS (
    SELECT CAST(YEAR(t.transaction_date) AS INTEGER) AS year,
           CASE p.product_type_id WHEN 1 THEN 'FRAME' WHEN 2 THEN 'SUNGLASSES'
                WHEN 3 THEN 'CONTACTLENS' WHEN 4 THEN 'LENS' END AS type_name,
           UPPER(TRIM(p.brand)) AS brand, l.transaction_id, l.quantity,
           ROUND(l.unit_price * l.quantity * CAST(100 + l.tax_rate AS DECIMAL(6,2)) * 0.01, 4) AS line_total
    FROM (SELECT DISTINCT * FROM sale_item) l JOIN product p USING (product_id)
    JOIN shop_transactions t ON t.transaction_id = l.transaction_id AND t.transaction_type_id = 1
)
SELECT CAST(3 - GROUPING(year) - GROUPING(type_name) - GROUPING(brand) AS INTEGER) AS level, year, type_name, brand,
       COUNT(DISTINCT transaction_id) AS sales, CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS units,
       CAST(COALESCE(SUM(line_total), 0) AS DECIMAL(38,4)) AS revenue
FROM lines GROUP BY ROLLUP (year, type_name, brand)

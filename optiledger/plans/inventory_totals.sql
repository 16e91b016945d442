-- Total stock value (NULL prices add nothing), total units and product count.
SELECT CAST(COALESCE(SUM(stock_quantity * price), 0) AS DECIMAL(38,2)) AS total_value,
       CAST(COALESCE(SUM(stock_quantity), 0) AS BIGINT) AS total_units,
       COUNT(*) AS product_count
FROM product

-- New transaction ids for the distinct baskets, contiguous above the largest id.
SELECT seq, (SELECT MAX(transaction_id) FROM shop_transactions)
            + row_number() OVER (ORDER BY seq) AS new_id
FROM (SELECT DISTINCT seq FROM baskets)

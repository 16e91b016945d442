-- Completed, Partial or Unpaid per transaction.
SELECT transaction_id,
       CASE WHEN remaining_balance = 0 THEN 'Completed'
            WHEN remaining_balance < total_amount THEN 'Partial' ELSE 'Unpaid' END
           AS payment_status
FROM shop_transactions

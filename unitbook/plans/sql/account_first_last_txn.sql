SELECT account_id,
       first(txn_id ORDER BY business_date NULLS FIRST, txn_id) AS first_txn_id,
       first(business_date ORDER BY business_date NULLS FIRST, txn_id) AS first_date,
       first(amount ORDER BY business_date NULLS FIRST, txn_id) AS first_amount,
       max(txn_id) AS last_txn_id,
       last(business_date ORDER BY txn_id) AS last_date,
       last(amount ORDER BY txn_id) AS last_amount,
       count(*) AS txn_count
FROM cash_txns WHERE account_id IS NOT NULL GROUP BY account_id

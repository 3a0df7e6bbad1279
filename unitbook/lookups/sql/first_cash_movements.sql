SELECT * FROM cash_txns WHERE account_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY business_date NULLS FIRST, txn_id) = 1

SELECT * FROM cash_txns t
WHERE txn_id = (SELECT max(txn_id) FROM cash_txns WHERE account_id = t.account_id)

SELECT txn_id, account_id, business_date, opened_on
FROM cash_txns JOIN accounts USING (account_id)
WHERE plan_type_id = 1 AND business_date < opened_on

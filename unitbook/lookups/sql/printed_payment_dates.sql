SELECT txn_id, strftime(business_date, '%d-%m-%Y') AS date_text FROM cash_txns

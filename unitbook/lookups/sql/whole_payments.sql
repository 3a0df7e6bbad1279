SELECT txn_id, floor(amount + 0.5)::BIGINT AS whole_amount FROM cash_txns

SELECT account_id, coalesce(reg_no, account_id::VARCHAR) AS account_number FROM accounts
